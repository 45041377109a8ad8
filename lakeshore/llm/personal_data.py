"""Personal data in whole texts: exact rules, and boosted trees for what they miss.

Four rules find addresses and numbers in their usual form and check them.
Wider patterns propose more spans: numbers without a country code, spelled-out
addresses, long keys.  Boosted trees judge each proposal by its format and by
the words around it, and a limit set on held-out examples selects the ones to
report.

Everything is Spark SQL over the columns of one row: matches, positions, the
features and the trees themselves.  No row needs another one, so no document is
shuffled and repeated or missing ids do no harm.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of personal data in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Patterns of the rules.  They begin only where a run of their characters does, so long runs are read once.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9])++",
}
#: Wider patterns, whose matches the trees judge.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(] ?(?i:at) ?[\])] ?[A-Za-z0-9-]++"
    r"(?: ?(?:\.|[\[(] ?(?i:dot) ?[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![A-Za-z0-9+.-])(?<![0-9] )\(?[0-9]{2,4}\)?[ .-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![A-Za-z0-9])(?![ .-][0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{20,}+",
}

#: Made-up text around proposals that are personal data (1) or not (0); # stands for a digit and ~ for a hex digit.
EXAMPLES = [
    (1, "please call (###) ###-#### today"), (1, "phone: ###-###-#### or mail"), (1, "mobile ### ### #### after six"),
    (1, "Tel. 0## #### ####, ask for Ann"), (1, "fax ###.###.####"), (1, "reach me at ###-###-#### any time"),
    (0, "part no. ###-###-#### in stock"), (0, "prices 100 200 3000 and more"), (0, "ISBN ###-####-#### of the book"),
    (0, "order ###-###-#### was sent"), (0, "pages ##-###-#### of volume"), (0, "measured ### ### #### units"),
    (0, "version ##.###.#### released"),
    (1, "write to ann.lee## (at) example (dot) com soon"), (1, "mail: bob~~ [at] example.org"), (1, "contact sue#[at]mail.example.net"),
    (0, "we met (at) noon . Then"), (0, "look [at] this . It works"),
    (1, 'token = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"'), (1, "api_key: ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"),
    (1, "password=~~~~~~~~~~~~~~~~~~~~~~~~"), (1, "secret key ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~ in the file"),
    (1, "Authorization: Bearer ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"),
    (0, "commit ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~ fixes it"), (0, "sha256 ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"),
    (0, "see the page top-10-ideas-for-your-next-trip-in-spring"), (0, "checksum: ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"),
    (0, "the file report_of_the_year_20##_final_version was read"), (0, "item ####################### in the list"),
]

_CUES = {
    "phone_cue": r"(?i)\b(?:call|tel|phone|mobile|cell|fax|reach me at|contact)\W*$",
    "secret_cue": r"(?i)(?:token|key|secret|password|passwd|pwd|bearer|credential)s?\W*$",
    "mail_cue": r"(?i)\b(?:mail|write to|contact|address)\W*$",
    "other_cue": r"(?i)\b(?:commit|sha\d*|md5|checksum|digest|hash|isbn|order|part|no|pages?|version|prices?|item|measured)\W*$",
}
FEATURES = ["is_email", "is_phone", "length", "digits", "letters", "breaks", "brackets", *_CUES]

#: Share of the selected held-out examples that must be personal data.
LEAST_PRECISION = 0.95
_CONTEXT = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern: an array of structs with start, place of the kind, end, value and context.

    Positions count characters from 0; the end is exclusive.  Texts between
    matches give the positions: each match starts after all before it.  Their
    lengths are added up by groups of 256, so many matches stay cheap.
    """
    group = 256

    def located(found: Column) -> Column:
        sizes = F.transform(
            F.arrays_zip(found["values"].alias("value"), F.slice(found["gaps"], 1, F.size(found["values"])).alias("gap")),
            lambda x: F.length(x["value"]) + F.length(x["gap"]),
        )
        return _let(sizes, lambda lengths: _let(_group_sums(lengths, group), lambda sums: placed(found, lengths, sums)))

    def placed(found: Column, lengths: Column, sums: Column) -> Column:
        def span(value: Column, k: Column) -> Column:
            whole = F.floor(k / group).cast("int")
            before = _total(F.slice(sums, 1, whole)) + _total(F.slice(lengths, whole * group + 1, k - whole * group))
            start = before + F.length(found["gaps"][k])
            return F.struct(
                start.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(value)).cast("long").alias("end"),
                value.alias("value"), F.substring(found["gaps"][k], -_CONTEXT, _CONTEXT).alias("before"),
            )

        return F.transform(found["values"], span)

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string,before:string>>")
    return _let(
        values,
        lambda v: F.when(F.size(v) > 0, _let(F.struct(v.alias("values"), F.split(text, pattern, -1).alias("gaps")), located)).otherwise(none),
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _group_sums(lengths: Column, group: int) -> Column:
    groups = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / group).cast("int"))
    return F.transform(groups, lambda g: _total(F.slice(lengths, g * group + 1, group)))


def _passes(span: Column) -> Column:
    """The checks that a rule's match must pass."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (
        F.when(span["kind"] == 1, span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(span["kind"] == 2, F.call_function("luhn_check", digits))
        .when(span["kind"] == 3, F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _measures(span: Column) -> list[Column]:
    """What the trees see of a proposal, in the order of ``FEATURES``."""
    value, before = span["value"], span["before"]
    numbers = [
        span["kind"] == 0, span["kind"] == 3, F.length(value), F.regexp_count(value, F.lit("[0-9]")),
        F.regexp_count(value, F.lit("[A-Za-z]")), F.regexp_count(value, F.lit("[ ._-]")), F.regexp_count(value, F.lit(r"[()\[\]]")),
    ]
    return [n.cast("double") for n in (*numbers, *(before.rlike(cue) for cue in _CUES.values()))]


def _proposed(text: Column) -> Column:
    return F.concat(*(find_spans(text, kind, pattern) for kind, pattern in PROPOSALS.items()))


def train_judge(spark: SparkSession, copies: int = 60) -> tuple[Callable[[Column], Column], float]:
    """Train the trees on ``copies`` fillings of every example.

    Returns the chance that a proposal is personal data, as an expression of
    its features, and the lowest limit at which the held-out fillings reach
    ``LEAST_PRECISION``.
    """
    examples = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in EXAMPLES))
    hexadecimal = F.sha2(F.concat_ws(" ", "id", "text").cast("binary"), 512)
    filled = F.array_join(
        F.transform(
            F.split("text", ""),
            lambda c, k: F.when(c == "#", F.substring("digits", k + 1, F.lit(1))).when(c == "~", F.substring("hex", k + 1, F.lit(1))).otherwise(c),
        ),
        "",
    )
    rows = spark.range(0, copies, 1, 1).select("id", F.inline(examples)).withColumn("hex", hexadecimal)
    rows = rows.withColumn("digits", F.translate("hex", "abcdef", "123456")).withColumn("text", filled)
    spans = rows.select("id", "label", F.explode(_proposed(F.col("text"))).alias("span"))
    measured = spans.select("id", F.col("label").cast("double"), *(m.alias(n) for m, n in zip(_measures(F.col("span")), FEATURES, strict=True)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(measured)
    trees = GBTClassifier(labelCol="label", maxIter=8, maxDepth=4, seed=1).fit(vectors.where("id % 4 != 0"))
    tested = trees.transform(vectors.where("id % 4 = 0")).select("label", vector_to_array("probability")[1].alias("chance"))
    limit, right, seen = 1.0, 0.0, 0
    for row in tested.groupBy(F.round("chance", 3).alias("chance")).agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("chance")).collect():
        right, seen = right + row["right"], seen + row["n"]
        if right >= LEAST_PRECISION * seen:
            limit = row["chance"] - 0.0005
    return _as_expression(trees.toDebugString, trees.treeWeights), limit


def _as_expression(described: str, weights: list[float]) -> Callable[[Column], Column]:
    """The boosted trees as nested conditions on an array of features."""
    lines = [line.strip() for line in described.splitlines() if re.match(r"\s*(If|Else|Predict|Tree)", line)]

    def node(rest: Iterator[str], features: Column) -> Column:
        line = next(rest)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, limit = re.search(r"feature (\d+) <= ([-\d.eE]+)", line).groups()
        low = node(rest, features)
        next(rest)  # the matching Else
        return F.when(features[int(feature)] <= float(limit), low).otherwise(node(rest, features))

    def chance(features: Column) -> Column:
        rest, margin = iter(lines), F.lit(0.0)
        for weight in weights:
            next(rest)  # the line that names the tree
            margin = margin + weight * node(rest, features)
        return 1 / (1 + F.exp(-2 * margin))

    return chance


def find_personal_data(docs: DataFrame, text: str = "text", base: str = "base_spans", found: str = "spans") -> DataFrame:
    """``docs`` with the spans of the rules as column ``base`` and those of rules and trees as ``found``.

    Columns that already have these names are replaced; all others stay.
    Spans are sorted by start and then by kind.  A proposal that lies wholly
    inside a rule's span adds nothing and is left out; one that reaches beyond
    it is judged, so a key with a card number in its digits is found whole.  A
    null text has no spans.
    """
    chance, limit = train_judge(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rules = F.array_sort(F.concat(*(F.filter(find_spans(body, kind, pattern), _passes) for kind, pattern in RULES.items())))

    def selected(span: Column) -> Column:
        adds = ~F.exists(base, lambda b: (b["start"] <= span["start"]) & (span["end"] <= b["end"]))
        return adds & (_let(F.array(*_measures(span)), chance) >= limit)

    return docs.withColumn(base, rules).withColumn(found, F.array_sort(F.concat(base, F.filter(_proposed(body), selected))))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets.

    Spans that overlap are replaced together, under the kind of the first.  A
    null text stays null, and all other columns stay as they are, whatever their names.
    """
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        parts = F.when(span["start"] >= done["end"], F.concat(done["parts"], F.array(gap, names[span["kind"]]))).otherwise(done["parts"])
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), parts.alias("parts"))

    def joined(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["end"] + 1).cast("int"), F.length(text)))

    base, spans = "_redact base spans", "_redact spans"  # names that no column of a table has
    found = find_personal_data(docs, text, base, spans)
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, joined)).otherwise(F.col(text))
    return found.withColumn(text, clean).select(*docs.columns)
