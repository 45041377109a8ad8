"""Document quality by co-training two classifiers on separate views.

One classifier sees the words and marks of the text, the other the document's
metadata and layout.  In each of a few rounds each judges all documents without
a label, and the other learns from those it is most sure of.  Both are then
calibrated on labelled rows that neither learned from, and their log-odds are
added up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.rule_forest import calibrated_limit, smallest_hashes
from lakeshore.llm.storage import new_folder, stored


@dataclass(frozen=True)
class CoTraining:
    """Settings of the training; every document is scored whatever they are.

    At most ``most_labelled`` labelled documents take part in the training,
    those with the smallest hashes of their ids, and all without a label.  One
    labelled row in ``held_out`` calibrates.  In each of ``rounds`` rounds a view
    passes on the documents that it puts beyond ``sure``.  A document is kept
    unless its score is below the limit that rejects a share ``most_lost`` of
    good labelled rows.
    """

    most_labelled: int = 12_000
    held_out: int = 4
    rounds: int = 2
    sure: float = 0.98
    most_lost: float = 0.002
    buckets: int = 1 << 14


#: Metadata and layout columns; names are hashed, numbers taken as they are.
LAYOUT = ["lang", "source", "log_length", "line_length", "capitals", "marks", "variety"]


def add_views(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """``docs`` with the vectors ``text_view`` and ``layout_view`` instead of the text.

    The text view has the runs of letters and of marks that occur.  The layout
    view has language and source by name, the text's length, its average line,
    its shares of capitals and marks, and its share of different words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    terms = F.regexp_extract_all(body, F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))
    length = F.length(body) + 1
    read = docs.withColumns(
        {
            "terms": terms,
            "lang": F.coalesce("lang", F.lit("")),
            "source": F.coalesce("source", F.lit("")),
            "log_length": F.log(length),
            "line_length": F.log(length / (F.regexp_count(body, F.lit("\n")) + 1)),
            "capitals": 10 * F.regexp_count(body, F.lit(r"\p{Lu}")) / length,
            "marks": 10 * F.regexp_count(body, F.lit(r"[^\p{L}\p{N}\s]")) / length,
        }
    ).drop(text)
    read = read.withColumn("variety", 10 * (F.size(F.array_distinct("terms")) + 1) / (F.size("terms") + 1))
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="terms", outputCol="term_view").transform(read)
    # To the same length, so that a long text isn't judged by its many terms.
    hashed = Normalizer(inputCol="term_view", outputCol="text_view").transform(hashed).drop("term_view")
    hasher = FeatureHasher(inputCols=LAYOUT, categoricalCols=["lang", "source"], numFeatures=1 << 12, outputCol="layout_view")
    return hasher.transform(hashed).drop("terms", *LAYOUT)


def _fit(rows: DataFrame, view: str) -> Model:
    """A classifier of one view, stored and read back.

    A fresh model holds on to its training rows and so to the session, which can't
    be sent to tasks once a query of it has been observed.
    """
    folder = new_folder(rows.sparkSession, "classifier")
    LogisticRegression(featuresCol=view, labelCol="good", regParam=1e-4, maxIter=25).fit(rows).save(folder)
    return LogisticRegressionModel.load(folder)


def _with_margin(rows: DataFrame, model: Model, name: str) -> DataFrame:
    """``rows`` with the model's log-odds of a good document as column ``name``."""
    model = model.copy().setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(rows).withColumn(name, vector_to_array("raw")[1]).drop("raw")


def _calibrated(rows: DataFrame, name: str) -> Column:
    """The log-odds in column ``name`` as the labelled ``rows`` bear them out."""
    vectors = VectorAssembler(inputCols=[name], outputCol="margin").transform(rows)
    model = LogisticRegression(featuresCol="margin", labelCol="good", regParam=1e-3).fit(vectors)
    return F.col(name) * float(model.coefficients[0]) + float(model.intercept)


def score_quality(docs: DataFrame, labels: DataFrame, how: CoTraining, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document by the two views.

    ``docs`` has the id, text, ``lang`` and ``source``; ``labels`` has the id
    and ``good`` (1 or 0).  Returns the id, ``score`` (chance that the document
    is good, 0 to 1) and ``kept``.  A missing text, language or source counts as
    an empty one.  If the labels are all of one kind there is nothing to learn:
    every score is 1 and every document is kept.
    """
    needed = docs.select(id_column, text, "lang", "source")
    truth = labels.select(id_column, F.col("good").cast("double")).dropna().dropDuplicates([id_column])
    labelled = smallest_hashes(truth.join(docs.select(id_column), id_column, "left_semi"), F.xxhash64(id_column), how.most_labelled, id_column)
    marked = truth.join(labelled.select(id_column, F.lit(True).alias("drawn")), id_column, "left")
    marked = marked.select(id_column, F.when(F.col("drawn"), F.col("good")).alias("good"), F.lit(True).alias("has_label"))
    views = stored(add_views(needed.join(marked, id_column, "left"), text, how.buckets), "views")
    known = views.where("good IS NOT NULL").withColumn("held_out", F.pmod(F.xxhash64(id_column, F.lit(1)), F.lit(how.held_out)) == 0)
    known = stored(known.repartition(8), "training")
    kinds = known.groupBy("held_out").agg(F.countDistinct("good").alias("kinds")).where("kinds = 2").count()
    if kinds < 2:
        return docs.select(id_column, F.lit(1.0).alias("score"), F.lit(True).alias("kept"))

    teachable = known.where("NOT held_out")
    models = {view: _fit(teachable, view) for view in ("text_view", "layout_view")}
    pool = views.where("has_label IS NULL").withColumn("held_out", F.lit(False))
    for _ in range(how.rounds):
        taught = {}
        for view, other in (("text_view", "layout_view"), ("layout_view", "text_view")):
            chance = F.lit(1.0) / (1 + F.exp(-F.col("margin")))
            judged = _with_margin(pool, models[other], "margin").withColumn("chance", chance)
            sure = judged.where((F.col("chance") >= how.sure) | (F.col("chance") <= 1 - how.sure))
            lessons = sure.withColumn("good", F.round("chance")).select(*teachable.columns)
            taught[view] = _fit(teachable.unionByName(lessons), view)
        models = taught

    def margins(rows: DataFrame) -> DataFrame:
        return _with_margin(_with_margin(rows, models["text_view"], "text_odds"), models["layout_view"], "layout_odds")

    tested = margins(known.where("held_out"))
    odds = _calibrated(tested, "text_odds") + _calibrated(tested, "layout_odds")
    scored = margins(views).select(id_column, (1 / (1 + F.exp(-odds))).alias("score"))
    scored = stored(scored, "scores")
    learned = teachable.select(id_column)
    fresh = scored.join(truth.where("good = 1"), id_column, "left_semi").join(learned, id_column, "left_anti")
    limit = calibrated_limit(fresh.withColumn("anomaly", 1 - F.col("score")), F.lit(True), how.most_lost)
    return scored.withColumn("kept", 1 - F.col("score") < max(limit, 0.5))
