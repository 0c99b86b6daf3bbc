"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts, and the weights are fitted on a bounded sample. In each pass,
every shard of the sample runs FTRL from the broadcast state, and Spark averages the updates. A held-out part of the
sample is then used for temperature scaling, so that scores can be interpreted as probabilities.
"""

import math
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.llm.batches import flatten_lists, slice_batches
from stintwise.llm.char_ngrams import TEXT_BATCH_BYTES, CharNgrams
from stintwise.llm.columns import temp_column_name, hash_uniform
from stintwise.llm.ftrl import Ftrl
from stintwise.llm.scratch import save_step, scratch_tables
from stintwise.workspace import distribute_library

UNDETERMINED = "und"
MAX_WEIGHTS = 1 << 24
_FEATURES_SCHEMA = "feature long, idf double, weights array<double>"
_SUMMARY_SCHEMA = (
    "languages array<string>, temperature double, longest int, hash_bits int"
)
_SHARD_BYTES = 4 << 20
_BANDS_PER_OCTAVE = 32
_TEMPERATURES = [2 ** (step / 8) for step in range(-48, 49)]
# Updates are summed as integer multiples of this step, so the model does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-32


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for a language identification model.

    Attributes:
        ngrams: Feature extractor. The number of features times the number of languages must not exceed `MAX_WEIGHTS`.
        learner: FTRL optimizer, with its learning rate and regularization settings.
        max_texts_per_language: Sample size limit. The distinct texts with the lowest hashes are used, untruncated.
        calibrate_every: Hold out every nth text of each language's sample for temperature calibration.
        passes: Number of training epochs over the remaining texts.
    """

    ngrams: CharNgrams = CharNgrams()
    learner: Ftrl = Ftrl()
    max_texts_per_language: int = 4000
    calibrate_every: int = 5
    passes: int = 3


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier. `weights` is mostly zeros, with a row per feature and a column per language."""

    languages: list[str]
    ngrams: CharNgrams
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its probability `score`, replacing any columns with those names. Only `text` is read.

        A text that is null or has no letters gets `und` with a score of 0, as does every text if the model has no
        languages. Ties go to the first language in code point order. Texts are never truncated, all rows are
        preserved, and empty input produces empty output.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        text = F.col("text").cast("string")
        logits_col = temp_column_name("logits")
        logits = F.col(logits_col)
        top_language = F.element_at(
            F.lit(self.languages), F.array_position(logits, 0.0).cast("int")
        )
        prediction_cols = {
            "lang_pred": F.when(_has_letter(text), top_language).otherwise(
                UNDETERMINED
            ),
            "score": F.when(
                _has_letter(text),
                1 / _softmax_denominator(logits, F.lit(self.temperature)),
            ).otherwise(0.0),
        }
        return (
            self._with_logits(docs, logits_col)
            .withColumns(prediction_cols)
            .drop(logits_col)
        )

    def evaluate(self, docs: DataFrame) -> DataFrame:
        """Evaluate predictions against the `lang` labels. Unlabelled rows are skipped, and duplicate rows each count.

        Returns one row per labelled or predicted language, including `und`, with `stated_n`, `predicted_n`,
        `precision`, `recall` and `mean_score`. The mean prediction score is close to the precision if the model is
        well calibrated. A metric with a zero denominator is null.
        """
        predictions = self.predict(
            docs.select(F.col("lang").cast("string"), "text").dropna(subset="lang")
        )
        confusion = predictions.groupBy("lang", "lang_pred").agg(
            F.count("*").alias("n"), F.sum("score").alias("score")
        )
        unpivoted = confusion.selectExpr(
            "stack(2, lang, n, 0L, 0D, 0L, lang_pred, 0L, n, score, IF(lang = lang_pred, n, 0L)) "
            "AS (lang, stated, predicted, score, agreed)"
        )
        return unpivoted.groupBy("lang").agg(
            F.sum("stated").alias("stated_n"),
            F.sum("predicted").alias("predicted_n"),
            F.try_divide(F.sum("agreed"), F.sum("predicted")).alias("precision"),
            F.try_divide(F.sum("agreed"), F.sum("stated")).alias("recall"),
            F.try_divide(F.sum("score"), F.sum("predicted")).alias("mean_score"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as Parquet to `folder`, which must not already contain a model.

        The save is complete only once the summary has been written.
        """
        indices = np.flatnonzero(self.idf)
        weights = pa.ListArray.from_arrays(
            np.arange(len(indices) + 1) * len(self.languages),
            self.weights[indices].ravel(),
        )
        features = pa.table(
            {"feature": indices, "idf": self.idf[indices], "weights": weights}
        )
        save_step(
            spark.createDataFrame(features, _FEATURES_SCHEMA), f"{folder}/features"
        )
        summary = (self.languages, self.temperature, *astuple(self.ngrams))
        save_step(
            spark.createDataFrame([summary], _SUMMARY_SCHEMA), f"{folder}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written to `folder` by `save`. Its predictions are bit-identical to the original's."""
        summary = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
        )
        features = (
            spark.read.schema(_FEATURES_SCHEMA).parquet(f"{folder}/features").toArrow()
        )
        ngrams = CharNgrams(summary.longest, summary.hash_bits)
        indices = features["feature"].to_numpy()
        idf = np.zeros(ngrams.features_n)
        weights = np.zeros((ngrams.features_n, len(summary.languages)))
        idf[indices] = features["idf"].to_numpy()
        weights[indices] = flatten_lists(features["weights"]).reshape(
            len(indices), len(summary.languages)
        )
        return cls(summary.languages, ngrams, idf, weights, summary.temperature)

    def _with_logits(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of per-language logits, shifted so that each row's maximum is 0."""
        distribute_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def logits(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], "text", TEXT_BATCH_BYTES
            )
            return pa.concat_arrays(
                [broadcast_model.value._logits(batch["text"]) for batch in batches]
            )

        return docs.withColumn(output_col, logits(F.col("text").cast("string")))

    def _logits(self, texts: pa.Array) -> pa.Array:
        vectors = self.ngrams.vectors(texts, self.idf)
        spans = map(slice, vectors.bounds, vectors.bounds[1:])
        logits = np.array(
            [
                vectors.values[span] @ self.weights.take(vectors.columns[span], axis=0)
                for span in spans
            ]
        )
        logits -= logits.max(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.languages), logits.ravel()
        )


def train_language_model(
    docs: DataFrame, training: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Other columns, row order and partitioning do not affect the result.

    Rows are skipped if the language is null or the text is null or has no letters. Duplicate rows each count toward
    document frequencies but are deduplicated in the sample. If no usable rows remain, the model has no languages.
    Raises `ValueError` if there are too many languages for the number of features.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).toDF("lang", "text")
    labelled = labelled.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    hashed = labelled.withColumn("draw", hash_uniform(F.col("text")))
    hashed = hashed.withColumn("band", F.floor(F.log2("draw") * _BANDS_PER_OCTAVE))
    cutoff_bands = _find_cutoff_bands(hashed, training)
    languages = sorted(cutoff_bands)
    ngrams = training.ngrams
    initial_weights = np.zeros((ngrams.features_n, len(languages)))
    model = LanguageModel(
        languages, ngrams, ngrams.inverse_frequencies(labelled), initial_weights
    )
    if not languages:
        return model

    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    candidates = hashed.where(
        F.col("band")
        <= F.get(F.lit([cutoff_bands[language] for language in languages]), label)
    )
    row_num = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = (
        candidates.select(label.alias("label"), "draw", "text")
        .distinct()
        .withColumn("place", row_num)
    )
    sample = ranked.where(F.col("place") <= training.max_texts_per_language)
    with scratch_tables(docs.sparkSession) as scratch:
        sample = scratch.save(
            sample.withColumn(
                "held_back", F.col("place") % training.calibrate_every == 0
            )
        )
        model = replace(
            model, weights=_fit(sample.where("NOT held_back"), model, training)
        )
        return replace(
            model, temperature=_fit_temperature(sample.where("held_back"), model)
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _softmax_denominator(logits: Column, temperature: Column) -> Column:
    return F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit / temperature)
    )


def _find_cutoff_bands(
    hashed: DataFrame, training: LanguageTrainingConfig
) -> dict[str, int]:
    """Return the highest hash band needed for each language's sample. The window only processes per-band counts."""
    band_counts = hashed.groupBy("lang", "band").agg(
        F.count_distinct("draw").alias("texts_n")
    )
    prior_count = F.sum("texts_n").over(
        Window.partitionBy("lang").orderBy("band")
    ) - F.col("texts_n")
    selected = band_counts.withColumn("before", prior_count).where(
        F.col("before") < training.max_texts_per_language
    )
    max_languages = MAX_WEIGHTS // training.ngrams.features_n
    cutoff_bands = dict(
        selected.groupBy("lang")
        .agg(F.max("band"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(cutoff_bands) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {training.ngrams.hash_bits} hash bits"
        )
    return cutoff_bands


def _fit(
    sample: DataFrame, model: LanguageModel, training: LanguageTrainingConfig
) -> np.ndarray:
    num_shards = math.ceil(
        (sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _SHARD_BYTES
    )
    # The largest languages have the lowest sampled `draw` values, so rehash to interleave languages within each shard.
    rehashed = sample.select("label", "text", F.xxhash64("draw", "label").alias("turn"))
    sharded = rehashed.withColumn(
        "shard", F.pmod("turn", F.lit(num_shards)).cast("int")
    )
    shards = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    state = np.zeros((2, *model.weights.shape))
    for _ in range(training.passes):
        broadcast_state = sample.sparkSession.sparkContext.broadcast((model.idf, state))
        train_fn = partial(_train_shard, broadcast_state, training)
        updates = shards.applyInArrow(
            lambda shard: train_fn(shard), "cell long, change long"
        )
        indices, totals = (
            column.to_numpy()
            for column in updates.groupBy("cell").sum("change").toArrow().columns
        )
        state.flat[indices] += totals * (_QUANTIZATION_STEP / num_shards)
        broadcast_state.unpersist()
    return training.learner.weights(state)


def _train_shard(
    start: Broadcast, training: LanguageTrainingConfig, shard: pa.Table
) -> pa.Table:
    idf, initial_state = start.value
    state = initial_state.copy()
    for batch in slice_batches(
        shard.sort_by("turn").to_batches(), "text", TEXT_BATCH_BYTES
    ):
        training.learner.learn(
            state,
            training.ngrams.vectors(batch["text"], idf),
            batch["label"].to_numpy(),
        )
    indices = np.flatnonzero(state != initial_state)
    return pa.table(
        {
            "cell": indices,
            "change": np.ceil(
                (state.flat[indices] - initial_state.flat[indices]) / _QUANTIZATION_STEP
            ).astype(int),
        }
    )


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss, or 1 if the holdout set is empty.

    Labels are smoothed as in Platt scaling. Otherwise, a holdout set with no errors would drive every score to 1.
    """
    smoothing = 1 / (holdout.count() + 2)
    logits = F.col("logits")
    temperature = F.col("temperature")
    mean_logit = F.aggregate(logits, F.lit(0.0), lambda acc, logit: acc + logit) / len(
        model.languages
    )
    expected_logit = (1 - smoothing) * F.get(logits, "label") + smoothing * mean_logit
    loss = (
        F.log(_softmax_denominator(logits, temperature)) - expected_logit / temperature
    )
    trials = model._with_logits(holdout, "logits").withColumn(
        "temperature", F.explode(F.lit(_TEMPERATURES))
    )
    losses = trials.groupBy("temperature").agg(F.round(F.avg(loss), 9).alias("loss"))
    best = losses.orderBy("loss", F.abs(F.log(temperature)), temperature).first()
    return best.temperature if best else 1.0
