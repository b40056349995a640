"""Personal data in texts: exact rules plus weakly supervised spans, with Spark expressions only.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and
checked (address parts, Luhn digit, number of digits); these spans always count.

Other identifiers (account numbers, access tokens) have no such rule.  Every long word
with a digit is a candidate, and so are shorter words, groups of digits and passwords
with a digit if a cue word stands before them.  Three labelers vote on each or abstain:
one looks at its form, one at cue words before it (a gazetteer), one at the signs around it.
Expectation-maximisation on the counts of vote patterns estimates how reliable each
labeler is and how likely each pattern is personal data.  These soft labels train the
final span classifier, a naive Bayes model over the candidates' features.  Patterns and
features have few values, so the driver only sees a small table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.corpus import corpus_table
from basketwise.sources.sinks import materialize

# A match starts where its first run of signs starts (or where the last match ended), and
# runs are never given back, so long texts of one run cost no more than others.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "number", "token")
CUE_WORDS = ("account", "api", "card", "iban", "id", "key", "pass", "passport", "password", "secret", "ssn", "token")
FILLERS = "number|no|nr|code|is|was"  # may stand between a cue word and its identifier
CONTEXT_CHARS = 33
BLOCK_CHARS = 1_000
LONG = 12  # a word of this length needs no cue word to be a candidate
_DATE = r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![A-Za-z0-9_-])"
_FILLER = rf"(?:[^A-Za-z0-9]{{1,4}}(?i:{FILLERS}))?"
# The cue words are looked for only before words with a digit, which are few.
_CUED = rf"(?<=(?<![A-Za-z])(?i:{'|'.join(CUE_WORDS)}){_FILLER}{_FILLER}[^A-Za-z0-9]{{1,4}})(?!{_DATE})"
_IBAN = r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9_-])"
_DIGIT_GROUPS = r"(?=[0-9](?:[ -]?[0-9]){5})[0-9]++(?:[ -][0-9]{2,}+)*+(?![A-Za-z0-9_-])"
_PASSWORD = r"""(?<=(?i:pass|password|secret)["']?(?: is)? ?[:= ] ?["']?)[^\s"'<>,;]{3,}[^\s"'<>,;.)]"""
CANDIDATE = (
    rf"(?<![A-Za-z0-9_-])(?:(?=[^\s0-9]{{0,63}}+[0-9]){_PASSWORD}|(?=[A-Za-z_-]*+[0-9])"
    rf"(?:{_CUED}(?:{_IBAN}|{_DIGIT_GROUPS})|[A-Za-z0-9_-]{{{LONG},}}+|{_CUED}[A-Za-z0-9_-]{{6,}}+))"
)
FEATURES = ("kind", "length_band", "form", "cue", "signs")


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    part = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{part}(\.{part}){{3}}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The first 1, 2, ... values of an array (0 or more each) combined, for instance their sums.

    The array is combined with itself at doubling distances, so no array grows value by value.
    """
    n = F.size(values)
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step < n)

    def double(done: Column, step: Column) -> Column:
        moved = F.concat(F.array_repeat(F.lit(0), step), F.slice(done, F.lit(1), F.size(done) - step))
        return F.zip_with(done, moved, combine)

    return F.aggregate(steps, values, double)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(found: str, gaps: str) -> Column:
    """Matches with start and end (code points, end exclusive) and the text around them.

    ``found`` holds the matches, ``gaps`` the texts before, between and after them.
    """
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    before = F.slice(gaps, 1, F.size(found))
    ends = _running(F.zip_with(before, found, lambda gap, match: F.length(gap) + F.length(match)), lambda a, b: a + b)
    zipped = F.arrays_zip(F.col(found).alias("found"), before.alias("before"), F.slice(gaps, 2, F.size(found)).alias("after"), ends.alias("end"))
    placed = F.transform(zipped, lambda m: F.struct(
        (m["end"] - F.length(m["found"])).alias("start"), m["end"].alias("end"), m["found"].alias("found"),
        F.right(m["before"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(m["after"], F.lit(1)).alias("after"),
    ))
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _span(kind: Column, s: Column) -> Column:
    return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))


def _candidate(s: Column) -> Column:
    """A candidate's span with its features; the three votes are 1 yes, 0 no, -1 abstain."""
    found, before = s["found"], s["before"]
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    number = digits == F.length(found)
    long_hex = found.rlike("^([0-9a-f]{24,}|[0-9A-F]{24,})$")
    form = (
        F.when(number, F.when(F.length(found).between(13, 19), 1).otherwise(-1))
        .when(long_hex, 1)
        .when((F.length(found) >= LONG) & (digits * 5 < F.length(found)), 0)
        .otherwise(-1)
    )
    cue = F.when(F.lower(before).rlike(rf"(^|[^a-z])({'|'.join(CUE_WORDS)})([^a-z]+({FILLERS})){{0,2}}[^a-z]*$"), 1).otherwise(-1)
    signs = (
        F.when(before.rlike("[=:][ ]*[\"']?$") | before.rlike("[\"']$"), 1)
        .when(before.rlike(r"[/.@#&?]$") | s["after"].rlike(r"^[/@]$"), 0)
        .otherwise(-1)
    )
    return F.struct(
        s["start"].alias("start"), F.when(number, KINDS.index("number")).otherwise(KINDS.index("token")).alias("kind"),
        s["end"].alias("end"), F.least(F.floor(F.length(found) / 8), F.lit(6)).cast("int").alias("length_band"),
        form.alias("form"), cue.alias("cue"), signs.alias("signs"),
    )


def spans_and_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``__rules`` (start, kind, end), sorted, and ``__candidates`` outside them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = {**PATTERNS, "candidate": CANDIDATE}
    found = docs.withColumns({f"__f_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    gaps = found.withColumns({f"__g_{k}": F.when(F.size(f"__f_{k}") > 0, F.split(text, p, -1)) for k, p in patterns.items()})
    placed = gaps.withColumns({f"__s_{k}": _located(f"__f_{k}", f"__g_{k}") for k in patterns})

    def checked(kind: str) -> Column:
        valid = F.filter(f"__s_{kind}", lambda s: _valid(kind, s["found"]))
        return F.transform(valid, lambda s: _span(F.lit(KINDS.index(kind)), s))

    ruled = placed.withColumn("__rules", F.sort_array(F.concat(*map(checked, PATTERNS))))
    free = F.filter(
        "__s_candidate", lambda c: ~F.exists("__rules", lambda r: (r["start"] < c["end"]) & (c["start"] < r["end"]))
    )
    return ruled.withColumn("__candidates", F.transform(free, _candidate)).select(*docs.columns, "__rules", "__candidates")


def labeler_posteriors(cells: list[Row], rounds: int = 50) -> list[float]:
    """Probability of personal data per cell (kind, votes, n), by expectation-maximisation.

    Two classes, votes independent given the class, one prior per kind.  Labelers start
    out as right in four of five cases.
    """
    votes = ("form", "cue", "signs")
    right = {(v, c): 0.8 for v in votes for c in (0, 1)}  # chance of a right vote in class c
    prior = {c.kind: 0.5 for c in cells}
    chance = [0.5] * len(cells)
    for _ in range(rounds):
        for i, cell in enumerate(cells):
            odds = math.log(prior[cell.kind] / (1 - prior[cell.kind]))
            for v in votes:
                if cell[v] == 1:
                    odds += math.log(right[v, 1] / (1 - right[v, 0]))
                elif cell[v] == 0:
                    odds += math.log((1 - right[v, 1]) / right[v, 0])
            chance[i] = 1 / (1 + math.exp(-odds))
        for kind in prior:
            own = [(p, c.n) for p, c in zip(chance, cells) if c.kind == kind]
            prior[kind] = (1 + sum(p * n for p, n in own)) / (2 + sum(n for _, n in own))
        for v in votes:
            for c in (0, 1):
                weight = [(p if c else 1 - p) * cell.n for p, cell in zip(chance, cells)]
                cast = sum(w for w, cell in zip(weight, cells) if cell[v] >= 0)
                agreed = sum(w for w, cell in zip(weight, cells) if cell[v] == c)
                right[v, c] = min(max((agreed + 4) / (cast + 5), 0.55), 0.99)  # better than chance, never certain
    return chance


def accepted_cells(cells: list[Row], chance: list[float]) -> list[Row]:
    """The feature cells that the naive Bayes classifier trained on the soft labels accepts."""
    totals = [sum((p if c else 1 - p) * cell.n for p, cell in zip(chance, cells)) for c in (0, 1)]

    def evidence(feature: str, value) -> float:
        share = [
            (1 + sum((p if c else 1 - p) * x.n for p, x in zip(chance, cells) if x[feature] == value)) / (2 + totals[c])
            for c in (0, 1)
        ]
        return math.log(share[1] / share[0])

    prior = math.log((1 + totals[1]) / (1 + totals[0]))
    return [cell for cell in cells if prior + sum(evidence(f, cell[f]) for f in FEATURES) > 0]


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``personal_spans``: sorted structs (start, kind, end), kind an index of ``KINDS``.

    Positions are code points from 0, ends exclusive.  Null texts have no spans.  Equal
    texts get equal spans.
    """
    kept = docs.columns if keep is None else keep
    found = materialize(spans_and_candidates(docs, text_col).select(*kept, "__rules", "__candidates"), "personal-data")
    features = found.select(F.explode("__candidates").alias("c")).select(*(F.col(f"c.{f}").alias(f) for f in FEATURES))
    cells = features.groupBy(*FEATURES).agg(F.count("*").alias("n")).orderBy(*FEATURES).collect()
    accepted = accepted_cells(cells, labeler_posteriors(cells)) if cells else []

    def taken(c: Column) -> Column:
        key = F.concat_ws("|", *(c[f].cast("string") for f in FEATURES))
        return key.isin(["|".join(str(cell[f]) for f in FEATURES) for cell in accepted])

    added = F.transform(F.filter("__candidates", taken), lambda c: _span(c["kind"], c))
    spans = F.sort_array(F.concat("__rules", added)) if accepted else F.col("__rules")
    return found.withColumn("personal_spans", spans).drop("__rules", "__candidates")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans as one.

    The text is cut into blocks first, so that a passage is taken from its own blocks and not
    looked for from the start of the text.
    """
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))

    def from_blocks(blocks: Column) -> Column:
        def passage(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK_CHARS).cast("int")
            count = F.floor(end / BLOCK_CHARS).cast("int") - first + 1
            return F.substr(F.array_join(F.slice(blocks, first + 1, count), ""), start - first * BLOCK_CHARS + 1, end - start)

        def replaced(reached: Column) -> Column:
            before = F.concat(F.array(F.lit(0)), F.slice(reached, F.lit(1), F.size(reached) - 1))
            parts = F.zip_with(spans, before, lambda s, at: F.when(
                s["start"] >= at, F.concat(passage(at, s["start"]), F.get(names, s["kind"]))
            ).otherwise(F.lit("")))
            return F.concat(F.array_join(parts, ""), passage(F.element_at(reached, -1), F.length(text)))

        return _let(_running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), replaced)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _let(blocks, from_blocks)).otherwise(text)


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` per span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(corpus_table(spark, data_dir, "documents"), keep=["doc_id"])

    def count(kind: int) -> Column:
        return F.size(F.filter("personal_spans", lambda s: s["kind"] == kind)).cast("long")

    ruled = F.filter("personal_spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(spans_as_text(ruled), 256).alias("base_sha256"),
        spans_as_text(F.col("personal_spans")).alias("spans"),
    )
