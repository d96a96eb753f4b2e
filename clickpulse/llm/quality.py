"""A quality classifier trained by co-training on a text view and a metadata view."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import stored

# White space and punctuation, as parts of regular expressions.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F«»“”„…]+"
SYMBOLS = "[#*$%&|<>!]"

MAX_LABELLED = 20_000
MAX_TAUGHT = 20_000
ROUNDS = 2
CONFIDENT = 0.95
# A vector of all features stays under half a megabyte. With a small heap the JVM gives larger
# arrays whole memory regions of their own, and every step of training makes dozens of them.
TEXT_FEATURES = 60_000
METADATA_FEATURES = 1 << 10
# Every fifth labelled document of a class calibrates the views, if each class has so many.
CALIBRATION_SHARE, CALIBRATION_LEAST = 5, 50
# With four parts or fewer, a pass adds up its gradients without a shuffle.
TRAINING_PARTS = 4


class View(NamedTuple):
    name: str
    features: int
    regularisation: float


VIEWS = (View("text", TEXT_FEATURES, 0.001), View("metadata", METADATA_FEATURES, 0.01))


def level(share: Column) -> Column:
    """A share from 0 to 1 on a scale of eleven doublings."""
    return F.floor(F.log2(1 + 1023 * F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))).cast("string")


def text_terms(text: Column) -> Column:
    """The words of a whole text without punctuation, and terms for its style:
    how much of it is symbols, how much capitals, and how often words recur.

    The words pass through one-element arrays, so the text is split only once
    even where Spark moves the terms into a filter, which repeats whatever an
    expression names twice.
    """
    size = F.greatest(F.length(text), F.lit(1))
    symbols = F.regexp_count(text, F.lit(SYMBOLS)) / size
    capitals = F.regexp_count(text, F.lit("[A-Z]")) / size

    def counted(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.array_distinct(words).alias("distinct"))

    def terms(words: Column) -> Column:
        n_words, distinct = words["n_words"], words["distinct"]
        style = [
            F.concat(F.lit("symbols="), level(symbols)),
            F.concat(F.lit("capitals="), level(capitals)),
            F.concat(F.lit("distinct="), F.floor(10 * F.size(distinct) / F.greatest(n_words, F.lit(1))).cast("string")),
            F.concat(F.lit("words="), F.floor(F.log2(n_words + 1.0)).cast("string")),
        ]
        return F.concat(distinct, F.array(*style))

    once = F.transform(F.array(F.split(F.lower(text), BETWEEN_WORDS)), counted)
    return F.transform(once, terms)[0]


def metadata_terms(docs: DataFrame) -> Column:
    """Language, source and length of a document as terms; a missing one is a term too."""
    known = [c for c in ("lang", "source") if c in docs.columns]
    terms = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("?"))) for c in known]
    if "n_chars" in docs.columns:
        terms.append(F.concat(F.lit("n_chars="), F.coalesce(F.floor(F.log2(F.col("n_chars") + 1.0)).cast("string"), F.lit("?"))))
    return F.array(F.lit("document"), *terms)


def with_features(docs: DataFrame) -> DataFrame:
    """Add a feature vector for each view, `text_features` and `metadata_features`."""
    termed = docs.withColumns(
        {"text_terms": text_terms(F.coalesce(F.col("text"), F.lit(""))), "metadata_terms": metadata_terms(docs)}
    )
    for view in VIEWS:
        hashing = HashingTF(numFeatures=view.features, binary=True, inputCol=f"{view.name}_terms", outputCol=f"{view.name}_features")
        termed = hashing.transform(termed)
    return termed.drop("text_terms", "metadata_terms")


def good_label() -> Column:
    """1 for a document of good quality that is not toxic, 0 for one that is bad
    or toxic, null where the labels do not say."""
    return (
        F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0.0)
        .when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1.0)
    )


def first_by_hash(ids: DataFrame, most: int) -> DataFrame:
    """At most so many rows, the same ones on every run."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


class QualityModel(NamedTuple):
    """A classifier and its calibration for each view, and the share of good
    documents. Without examples of both classes there are no classifiers."""

    classifiers: dict[str, Model]
    calibration: dict[str, tuple[float, float]]
    prior: float

    def log_odds(self, name: str) -> Column:
        """Calibrated log-odds that a document is good, in one view."""
        slope, offset = self.calibration[name]
        return slope * vector_to_array(F.col(f"{name}_margin"))[1] + offset

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `text_score`, `metadata_score` and their combination `score`."""
        if not self.classifiers:
            return docs.withColumns({c: F.lit(self.prior) for c in ("text_score", "metadata_score", "score")})
        scored = with_features(docs)
        for name, classifier in self.classifiers.items():
            scored = classifier.transform(scored)
        logistic = lambda odds: 1 / (1 + F.exp(-odds))
        both = [self.log_odds(view.name) for view in VIEWS]
        combined = both[0] + both[1] - F.log(F.lit(self.prior / (1 - self.prior)))
        return scored.withColumns(
            {"text_score": logistic(both[0]), "metadata_score": logistic(both[1]), "score": logistic(combined)}
        ).select(*docs.columns, "text_score", "metadata_score", "score")


def fit_view(rows: DataFrame, view: View) -> Model:
    return LogisticRegression(
        featuresCol=f"{view.name}_features",
        labelCol="good",
        weightCol="weight",
        rawPredictionCol=f"{view.name}_margin",
        probabilityCol=f"{view.name}_chance",
        predictionCol=f"{view.name}_prediction",
        regParam=view.regularisation,
        maxIter=20,
        standardization=False,
    ).fit(rows)


def calibrate(rows: DataFrame, classifier: Model, view: View) -> tuple[float, float]:
    """Slope and offset that turn a view's margins into log-odds, fitted on
    documents that its classifier has not seen."""
    margins = classifier.transform(rows).select("good", F.array(vector_to_array(f"{view.name}_margin")[1]).alias("margin"))
    fitted = LogisticRegression(labelCol="good", regParam=0.001, maxIter=40).fit(
        margins.select("good", array_to_vector("margin").alias("features"))
    )
    return float(fitted.coefficients[0]), float(fitted.intercept)


def labelled_ids(labels: DataFrame, most: int) -> DataFrame:
    """At most so many labelled documents, and which of them are kept `apart` for calibration."""
    known = labels.select("doc_id", good_label().alias("good")).where("good IS NOT NULL AND doc_id IS NOT NULL")
    known = first_by_hash(known.groupBy("doc_id").agg(F.min("good").alias("good")), most)
    by_class = Window.partitionBy("good")
    place = F.row_number().over(by_class.orderBy(F.xxhash64("doc_id"), "doc_id"))
    return known.withColumns({"place": place, "of_class": F.count("*").over(by_class)}).select(
        "doc_id", "good", ((F.col("place") % CALIBRATION_SHARE == 0) & (F.col("of_class") >= CALIBRATION_LEAST)).alias("apart")
    )


def confident(pool: DataFrame, classifiers: dict[str, Model], most: int) -> dict[str, DataFrame]:
    """Let both classifiers score all unlabelled documents. Returns for each view the ids and
    verdicts it is sure of, at most `most` of them, chosen by a hash of the id."""
    scored = with_features(pool)
    for classifier in classifiers.values():
        scored = classifier.transform(scored)
    sure = {}
    for name in classifiers:
        chance = vector_to_array(f"{name}_chance")[1]
        sure[name] = F.when(chance >= CONFIDENT, 1.0).when(chance <= 1 - CONFIDENT, 0.0).alias(name)
    verdicts = stored(scored.select("doc_id", *sure.values()))  # a filter before this would score every text twice
    counts = verdicts.agg(*(F.count(name).alias(name) for name in sure)).first()
    place = F.pmod(F.xxhash64("doc_id", F.lit("taught")), F.lit(1_000_000))
    return {
        name: verdicts.where(F.col(name).isNotNull() & (place < int(1_000_000 * most / max(counts[name], 1)))).select("doc_id", F.col(name).alias("good")).limit(most)
        for name in sure
    }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    rounds: int = ROUNDS,
    max_taught: int = MAX_TAUGHT,
) -> QualityModel:
    """Co-train a text classifier and a metadata classifier.

    Training uses the labels of at most `max_labelled` documents, chosen by a
    hash of their ids; all others count as unlabelled. In every round each
    classifier scores all unlabelled documents, and those of which it is
    confident become examples for the other one, at most `max_taught` of them. They weigh no more
    than the labelled ones and leave the balance of both classes as it is, so a view that is sure of one class only teaches nothing. Of larger sets of labels, a fifth of each class
    calibrates the two views. With fewer than fifty labels of a class
    all are learned from, and the classifiers' own log-odds stand.
    """
    chosen = stored(labelled_ids(labels, max_labelled))
    counts = {r["good"]: r["count"] for r in chosen.groupBy("good").count().collect()}
    total = sum(counts.values())
    prior = (counts.get(1.0, 0) + 1) / (total + 2)
    texts = docs.select("doc_id", "text", *(c for c in ("lang", "source", "n_chars") if c in docs.columns))
    features = [f"{view.name}_features" for view in VIEWS]

    def examples(ids: DataFrame, most: int) -> DataFrame:
        rows = texts.join(F.broadcast(ids.limit(most)), "doc_id")  # has a fixed largest size
        return with_features(rows).select(*ids.columns, *features).coalesce(TRAINING_PARTS)

    labelled = examples(chosen, max_labelled).withColumn("weight", F.lit(1.0)).persist()
    seen, unseen = labelled.where("NOT apart"), labelled.where("apart")
    n_seen = {r["good"]: r["count"] for r in seen.groupBy("good").count().collect()}
    if len(n_seen) < 2:
        labelled.unpersist()
        return QualityModel({}, {}, prior)

    classifiers = {view.name: fit_view(seen, view) for view in VIEWS}
    pool = texts.join(F.broadcast(chosen.select("doc_id").limit(max_labelled)), "doc_id", "left_anti")
    for _ in range(rounds):
        verdicts, taught = confident(pool, classifiers, max_taught), {}
        for view, other in (VIEWS, VIEWS[::-1]):
            pseudo = examples(verdicts[view.name], max_taught).persist()
            n_taught = {r["good"]: r["count"] for r in pseudo.groupBy("good").count().collect()}
            part = min(1.0, *(n_taught.get(good, 0) / n for good, n in n_seen.items()))
            weight = F.lit(0.0)
            for good, n in n_taught.items():
                weight = F.when(F.col("good") == good, part * n_seen[good] / n).otherwise(weight)
            columns = ["good", "weight", *features]
            rows = seen.select(columns).union(pseudo.withColumn("weight", weight).select(columns))
            taught[other.name] = fit_view(rows.coalesce(TRAINING_PARTS), other)
            pseudo.unpersist()
        classifiers = taught
    known = {r["good"] for r in unseen.select("good").distinct().collect()}
    calibration = {view.name: calibrate(unseen, classifiers[view.name], view) if len(known) == 2 else (1.0, 0.0) for view in VIEWS}
    labelled.unpersist()
    return QualityModel(classifiers, calibration, prior)


def classify_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every document and decide whether it is kept.

    Adds `text_score`, `metadata_score`, `score` and `kept` (a score of at least
    `threshold`) to the columns of `docs`. A null text counts as empty, and texts are read whole. Repeated rows
    are kept, an empty table gives no rows. With
    labels of one class only, every document gets the share of good labels and
    is kept.
    """
    model = train_quality_model(docs, labels)
    kept = F.col("score") >= threshold if model.classifiers else F.lit(True)
    return model.score(docs).withColumn("kept", kept)


def classified(docs: DataFrame, labels: DataFrame, *others: Column) -> DataFrame:
    metadata = [c for c in ("lang", "source", "n_chars") if c in docs.columns]
    return classify_documents(docs.select("doc_id", "text", *metadata, *others), labels)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's id, scores and verdict."""
    return classified(docs, labels).select("doc_id", "text_score", "metadata_score", "score", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns, whatever their names."""
    return classified(docs, labels, F.struct(*docs.columns).alias("document")).where("kept").select("document.*")
