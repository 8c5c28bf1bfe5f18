"""Flow-forecast jobs over a folder of tables.

``flow_records`` stands for the Kafka topic, ``consumer_offsets`` for the
consumer groups' commits, ``flow_models``/``model_weights`` for the stored
models.  Each function takes the session and the folder and returns a
DataFrame; steps that must leave a table behind (quarantines, reports)
write it under a fresh folder of the session's checkpoint root, or under an
explicit ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwright.functions.correction import DEFAULT_SCALE, DEFAULT_CORRECTION
from streamwright.operators import fields, forecast, framing, records, resync
from streamwright.operators.fitting import finite_frames, fit_readout, model_rows, reservoir
from streamwright.operators.models import load_models, model_weights_check
from streamwright.operators.scoring import forecast_ahead, score_frames
from streamwright.session import new_work_dir
from streamwright.sources.kafka import decoded_records
from streamwright.sources.tables import (CONSUMER_OFFSETS, FLOW_MODELS, FLOW_RECORDS, MODEL_WEIGHTS,
                                         read_table)


# Detectors that do not report every 30 seconds, with their interval.
FAST_DETECTORS = {"VDS-0000417-N": 2.0}


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLOW_RECORDS)


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.frames_by_key(_records(spark, tables_dir))


def _resynced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resync.resynced_frames(resync.segments(_records(spark, tables_dir)))


def _written_frames(spark: SparkSession, tables_dir: str, purpose: str) -> DataFrame:
    """The frames written once to a fresh work folder, for jobs that branch on them.

    A job that uses the frames in more than one branch would otherwise run
    the framing (scan, de-duplication and shuffles) once per branch.
    """
    return materialize(_frames(spark, tables_dir), new_work_dir(spark, purpose))


def _models(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, FLOW_MODELS), read_table(spark, tables_dir, MODEL_WEIGHTS)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Records and fields ---------------------------------------------------------

def kafka_flow_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as typed rows: distinct records, tombstones skipped, text decoded."""
    return decoded_records(_records(spark, tables_dir))


def flow_record_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeated record identities with their copy counts.

    One aggregation per identity yields both: the de-duplicated records
    (one row per identity, with its number of copies) are written under
    ``out_dir`` for the later steps, and the report is read from them.
    """
    recs = _records(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "flow-records-distinct")
    rest = [c for c in recs.columns if c not in ("topic", "partition", "offset")]
    distinct = (recs.groupBy("topic", "partition", "offset")
                .agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in rest]))
    written = materialize(distinct, out)
    return written.where(F.col("copies") > 1).select("topic", "partition", "offset", "copies")


def retried_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeating the previous record of their partition (producer retries)."""
    return records.retried_records(_records(spark, tables_dir))


def flow_backfill_from_offsets(spark: SparkSession, tables_dir: str,
                               group_id: str = "flow-forecast") -> DataFrame:
    """Records a restarted group reads: from its latest commit per partition."""
    return records.flow_backfill_records(_records(spark, tables_dir),
                                         read_table(spark, tables_dir, CONSUMER_OFFSETS), group_id)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets between each group's latest commit and each partition's end."""
    return records.consumer_lag(_records(spark, tables_dir),
                                read_table(spark, tables_dir, CONSUMER_OFFSETS))


def field_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.field_tokens(_records(spark, tables_dir))


def drop_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.drop_empty_fields(_records(spark, tables_dir))


def parse_numbers_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse: evaluating it fails when any field is not a number."""
    return fields.parse_numbers_strict(_records(spark, tables_dir))


def parse_numbers_lenient(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lenient parse; the fields that are not numbers go to a quarantine table."""
    recs = _records(spark, tables_dir)
    out = quarantine_dir or new_work_dir(spark, "token-rejects")
    fields.token_rejects(recs).write.mode("overwrite").parquet(out)
    return fields.parse_numbers_lenient(recs)


def token_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fields that are not numbers, written to and read back from the quarantine."""
    out = out_dir or new_work_dir(spark, "token-rejects")
    return materialize(fields.token_rejects(_records(spark, tables_dir)), out)


def frame_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.frame_fields(_records(spark, tables_dir))


# Framing --------------------------------------------------------------------

def frames_by_key(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted frames per detector; rejected frames go to a quarantine table.

    All complete frames are written once under ``out_dir``; the accepted
    frames and the quarantine are both read from that table.
    """
    out = out_dir or new_work_dir(spark, "frames")
    every = materialize(framing.frames_with_rejects(_records(spark, tables_dir)), f"{out}/all")
    every.where(F.col("bad_fields") > 0).select(
        "series", "frame_no", "partition", "offset", "bad_fields"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    return every.where(F.col("bad_fields") == 0).drop("bad_fields")


def frame_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete frames holding a non-number, written to the quarantine table."""
    out = out_dir or new_work_dir(spark, "frame-rejects")
    return materialize(framing.frame_rejects(_records(spark, tables_dir)), out)


def pending_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.pending_remainder(_records(spark, tables_dir))


def frames_by_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.frames_by_message(_records(spark, tables_dir))


def frames_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.frames_by_partition(_records(spark, tables_dir))


def single_queue_framing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All partitions as one queue, in partition then offset order, cut every 14."""
    return framing.single_queue_frames(_records(spark, tables_dir))


def misaligned_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.misaligned_series(_records(spark, tables_dir))


def late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.late_frames(_written_frames(spark, tables_dir, "late-frames"))


def detector_gaps(spark: SparkSession, tables_dir: str, interval: float = 30.0,
                  intervals: dict[str, float] | None = None) -> DataFrame:
    """Missing reports per detector; ``intervals`` defaults to the one detector that reports every 2 seconds."""
    return framing.detector_gaps(_written_frames(spark, tables_dir, "detector-gaps"), interval,
                                 FAST_DETECTORS if intervals is None else intervals)


def resync_frames(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frames cut at their times; the other segments go to a quarantine table."""
    out = out_dir or new_work_dir(spark, "resync-frames")
    every = materialize(resync.segments(_records(spark, tables_dir)), f"{out}/all")
    every.where(~resync.is_frame()).drop("vals").write.mode("overwrite").parquet(f"{out}/quarantine")
    return resync.resynced_frames(every)


def flow_series_rebuild(spark: SparkSession, tables_dir: str, interval: float = 30.0,
                        intervals: dict[str, float] | None = None) -> DataFrame:
    """Each detector's flow at every moment, by majority of the frames that report it."""
    return resync.rebuilt_series(_resynced(spark, tables_dir), interval, FAST_DETECTORS if intervals is None else intervals)


# Forecasts ------------------------------------------------------------------

def scale_flows(spark: SparkSession, tables_dir: str, model_id: str = "flow-lstm-2026a") -> DataFrame:
    """Each frame's flows times the model's input scale."""
    models = read_table(spark, tables_dir, FLOW_MODELS)
    row = models.where(F.col("model_id") == model_id).select("input_scale").first()
    if row is None:
        raise ValueError(f"unknown model {model_id!r}")
    return forecast.scaled_flows(_frames(spark, tables_dir), float(row[0]))


def correct_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.correct_forecast(_frames(spark, tables_dir))


def correction_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.correction_branch_counts(_frames(spark, tables_dir))


def forecast_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted, 'actual' and time per frame; the report is written as a table."""
    rep = forecast.forecast_report(forecast.last_value_forecasts(_frames(spark, tables_dir)))
    return materialize(rep, out_dir or new_work_dir(spark, "forecast-report"))


def forecast_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_messages(forecast.last_value_forecasts(_frames(spark, tables_dir)))


def flow_message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.flow_message_roundtrip(_frames(spark, tables_dir))


def flow_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.flow_hourly_profile(_frames(spark, tables_dir))


def flow_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.flow_quantiles(_frames(spark, tables_dir))


def active_detectors_approx(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct detectors (keys, byte-exact) per hour of record time."""
    recs = _records(spark, tables_dir)
    live = (recs.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"]))
    # The sketch skips empty input; a fixed first byte keeps every key non-empty.
    key = F.concat(F.lit(bytearray(b"\x01")), F.col("key"))
    # Whole UTC hours from epoch seconds, whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / F.lit(3600)) * F.lit(3600))
    return (live.groupBy(hour.alias("hour_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("detectors")))


def model_weights_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_weights_check(*_models(spark, tables_dir))


def lstm_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame scored by every usable stored model, corrected."""
    specs = load_models(*_models(spark, tables_dir))
    return score_frames(_frames(spark, tables_dir), specs)


def lstm_last_flow_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only each frame's 12th flow scored, as a one-step sequence (uncorrected)."""
    specs = load_models(*_models(spark, tables_dir))
    return score_frames(_frames(spark, tables_dir), specs, last_flow_only=True).select(
        "series", "frame_no", "model_id", "raw")


def flow_forecast_ahead(spark: SparkSession, tables_dir: str, model_id: str = "flow-lstm-2026b", steps: int = 12) -> DataFrame:
    """Each detector's next ``steps`` intervals, forecast from its latest frame on."""
    spec, = load_models(*_models(spark, tables_dir), [model_id])
    return forecast_ahead(resync.latest_frames(_resynced(spark, tables_dir)), spec, steps)


def fit_correction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correction gains refitted for every usable model, written as a table for later forecasts."""
    specs = load_models(*_models(spark, tables_dir))
    frames = finite_frames(_resynced(spark, tables_dir).withColumnRenamed("segment_no", "frame_no"))
    fitted = resync.fitted_corrections(score_frames(frames, specs, keep=["supplied_flow"]))
    return materialize(fitted, out_dir or new_work_dir(spark, "fitted-correction"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE and RMSE per series and model (stored models and the last value)."""
    frames = _written_frames(spark, tables_dir, "forecast-accuracy")
    specs = load_models(*_models(spark, tables_dir))
    stored = (score_frames(frames, specs, keep=["supplied_flow"])
              .select("series", "model_id", F.col("corrected").alias("predicted"), "supplied_flow"))
    last = (forecast.last_value_forecasts(frames)
            .select("series", F.lit("last_value").alias("model_id"), "predicted", "supplied_flow"))
    return forecast.forecast_accuracy(stored.unionByName(last))


def forecast_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge last-value forecasts into a table keyed by (series, time)."""
    from streamwright.plans.merge import merge_forecasts
    fc = forecast.last_value_forecasts(_frames(spark, tables_dir), DEFAULT_CORRECTION)
    rows = fc.select("series", "time", "predicted", "actual", "partition", "offset", "frame_no")
    target = target_dir or new_work_dir(spark, "forecast-upsert")
    return merge_forecasts(spark, target, rows)


# Backfill and refit ---------------------------------------------------------

def flow_backfill_forecast(spark: SparkSession, tables_dir: str, group_id: str = "flow-forecast-backfill",
                           out_dir: str | None = None) -> DataFrame:
    """Forecast every frame from a group's committed positions onward.

    Writes, under ``out_dir``: the report (replaced on every run, so a rerun
    leaves no duplicates), the rejected frames, and afterwards the group's
    new commit per partition (the offset after the last record read), in the
    ``consumer_offsets`` layout.  Returns the report as written.
    """
    out = out_dir or new_work_dir(spark, "flow-backfill")
    offsets = read_table(spark, tables_dir, CONSUMER_OFFSETS)
    recs = records.records_from_positions(_records(spark, tables_dir), offsets, group_id)
    every = materialize(framing.frames_with_rejects(recs), f"{out}/frames")
    every.where(F.col("bad_fields") > 0).select(
        "series", "frame_no", "partition", "offset", "bad_fields"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    report = forecast.forecast_report(forecast.last_value_forecasts(
        every.where(F.col("bad_fields") == 0)))
    written = materialize(report, f"{out}/report")
    (recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
     .select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
             F.lit("backfill").alias("commit_metadata"),
             F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(f"{out}/commits"))
    return written


def fit_flow_forecaster(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        test_from: float = 1772928000.0, model_id: str = "flow-refit") -> DataFrame:
    """Refit the forecaster on frames before ``test_from``; score the rest.

    The fitted model is written in the ``flow_models``/``model_weights``
    layout under ``out_dir`` and read back through the same check and loader
    the streaming job uses, so the returned predictions are what the job
    would produce with it.
    """
    out = out_dir or new_work_dir(spark, "flow-refit")
    frames = materialize(finite_frames(_frames(spark, tables_dir)), f"{out}/frames")
    spec = fit_readout(frames.where(F.col("time") < test_from), reservoir(model_id, DEFAULT_SCALE))
    models, weights = model_rows(spark, spec, note=f"readout refit on frames before {test_from:.0f}")
    models.write.mode("overwrite").parquet(f"{out}/flow_models")
    weights.write.mode("overwrite").parquet(f"{out}/model_weights")
    specs = load_models(spark.read.parquet(f"{out}/flow_models"),
                        spark.read.parquet(f"{out}/model_weights"), [model_id])
    test = frames.where(F.col("time") >= test_from)
    return score_frames(test, specs).select("series", "frame_no", F.col("corrected").alias("predicted"))


def detector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-detector health: records, values, frames, rejects, pending values, time span."""
    return framing.detector_summary(_records(spark, tables_dir))
