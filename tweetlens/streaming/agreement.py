"""Monitor agreement between lexicon predictions and human labels that arrive on a separate stream."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tweetlens.functions.dates import HOUR, to_local_date, seconds_between, time_bucket
from tweetlens.operators.evaluation import usable_labels
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.scoring import classify
from tweetlens.streaming.job import StreamJob, append_batch, read_appended
from tweetlens.support.filesystem import FileSystemClient

_LEXICON, _HUMAN = _RATERS = ("lexicon", "human")


class LabelAgreement(StreamJob):
    """Join fetched tweets to the human labels assigned within ``horizon`` seconds after the fetch.

    Either side may arrive arbitrarily late, so a stream-stream join would have to drop rows behind a watermark or keep
    unbounded state. Instead, each batch is written without its text, partitioned into periods of ``horizon`` seconds.
    It is then joined only with the periods it can match, and adaptive query execution handles skewed tweet IDs.
    """

    VERDICTS = "tweetid bigint, at timestamp, verdict string, rater string, period bigint, batch bigint"
    MATCHES = "tweetid bigint, extractedts timestamp, sentiment string, labelled_at timestamp, label string"

    reads = ("tweetid", "extractedts", "text")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Lookups,
        horizon: int = 72 * HOUR,
    ):
        super().__init__(spark, folder)
        self._lookups, self._horizon = lookups, horizon
        self._verdicts = f"{folder}/verdicts"
        self.matches = f"{folder}/matches"

    def _file(self, verdicts_df: DataFrame, batch_id: int) -> dict[str, list[int]]:
        """Write a batch, overwriting any previous attempt, and return the periods written for each rater."""
        df = verdicts_df.withColumns(
            {"period": time_bucket(col("at"), self._horizon), "batch": lit(batch_id)}
        )
        metrics = [
            collect_set(when(col("rater") == rater, col("period"))).alias(rater)
            for rater in _RATERS
        ]
        observation = Observation()
        writer = df.observe(observation, *metrics).write.partitionBy(
            "rater", "period", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._verdicts
        )
        return observation.get

    def _filed(self, rater: str, periods: set[int], subfolder: str = "") -> DataFrame:
        """Read a rater's verdicts for ``periods``. Other files are not listed, so Spark's size estimate is accurate."""
        rater_dir = f"{self._verdicts}/rater={rater}"
        partitions = {f"period={period}" for period in periods}.intersection(
            FileSystemClient(self.spark).names_in(rater_dir)
        )
        reader = self.spark.read.schema(self.VERDICTS).option(
            "basePath", self._verdicts
        )
        return reader.parquet(
            *(f"{rater_dir}/{partition}/{subfolder}" for partition in partitions)
        )

    def _pair(self, predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        columns = "tweetid", "at", "verdict"
        predictions_df = predictions_df.select(*columns).toDF(
            "tweetid", "extractedts", "sentiment"
        )
        labels_df = labels_df.select(*columns).toDF("tweetid", "labelled_at", "label")
        within_horizon = seconds_between(
            col("extractedts"), col("labelled_at")
        ).between(0, self._horizon)
        return predictions_df.join(labels_df, "tweetid").filter(within_horizon)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        verdict = coalesce("label", "sentiment").alias("verdict")
        rater = when(col("label").isNull(), _LEXICON).otherwise(_HUMAN).alias("rater")
        rater_periods = self._file(
            classify(batch_df, self._lookups).select("tweetid", "at", verdict, rater),
            batch_id,
        )
        prediction_periods = set(rater_periods[_LEXICON])
        label_periods = set(rater_periods[_HUMAN])
        new_predictions_df = self._filed(
            _LEXICON, prediction_periods, f"batch={batch_id}"
        )
        new_labels_df = self._filed(_HUMAN, label_periods, f"batch={batch_id}")
        predictions_df = self._filed(
            _LEXICON, label_periods | {period - 1 for period in label_periods}
        )
        labels_df = self._filed(
            _HUMAN, prediction_periods | {period + 1 for period in prediction_periods}
        )
        # Emit each match exactly once, in the batch where the later of its two rows arrives.
        label_matches_df = self._pair(
            predictions_df.filter(col("batch") < batch_id), new_labels_df
        )
        append_batch(
            self._pair(new_predictions_df, labels_df).union(label_matches_df),
            self.matches,
            batch_id,
        )

    def _writer(self, raw_df: DataFrame, labels_df: DataFrame) -> DataStreamWriter:
        tweets_df = raw_df.select("tweetid", col("extractedts").alias("at"), "text")
        human_labels_df = usable_labels(labels_df).select(
            "tweetid", col("labelled_at").alias("at"), "label"
        )
        events_df = drop_nulls(
            tweets_df.unionByName(human_labels_df, allowMissingColumns=True),
            "tweetid",
            "at",
        )
        return events_df.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        """Return match counts by labelling date, human ``label`` and lexicon ``sentiment``."""
        matches_df = read_appended(self.spark, self.matches, self.MATCHES)
        return matches_df.groupBy(
            to_local_date(col("labelled_at")).alias("date"), "label", "sentiment"
        ).count()
