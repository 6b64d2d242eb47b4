"""Streaming results stay correct under out-of-order delivery and a crash before the checkpoint commit."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.operators.metrics import compare_models
from tastemill.plans.inputs import InputTables
from tastemill.sources.stores import FileStore
from tastemill.sources.tables import SCHEMAS
from tastemill.sources.text_files import read_lines_stream, write_lines
from tastemill.streaming.attribution import RatingAttribution, stream_rating_attribution
from tastemill.streaming.averages import ItemAverages, stream_item_averages
from tastemill.streaming.ingest import FileIngest
from tastemill.streaming.lists import ListRefresh
from tastemill.streaming.monitoring import PredictionError
from tastemill.streaming.sessions import RatingSessions
from tastemill.streaming.training import OnlineTraining
from tastemill.streaming.windows import ItemWindows
from tests.awkward_tables import write_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    query_cleaned_inputs,
    count_scanned_rows,
)
from tests.settings import session_settings

NOON = datetime(2025, 3, 1, 12)
JOBS = {
    "stream_item_averages": lambda folder, inputs: ItemAverages(folder),
    "stream_item_windows": lambda folder, inputs: ItemWindows(folder),
    "stream_prediction_error": lambda folder, inputs: PredictionError(
        folder, inputs.model()
    ),
    "stream_rating_attribution": lambda folder, inputs: RatingAttribution(folder),
    "stream_rating_sessions": lambda folder, inputs: RatingSessions(folder),
    "stream_refresh_lists": lambda folder, inputs: ListRefresh(
        folder, FileStore(folder / "kv"), *inputs.vectors("item")
    ),
}


class ParquetSourceFolder:
    """A folder of Parquet files used as a streaming file source."""

    def __init__(self, folder, table="rating_events"):
        self.folder = folder / "arriving" / table
        self.folder.create()
        self.stream = folder.spark.readStream.schema(SCHEMAS[table]).parquet(
            self.folder.path
        )

    def deliver(self, df):
        df.write.mode("append").parquet(self.folder.path)

    def deliver_events(self, *events):
        self.deliver(self.folder.spark.createDataFrame(events, self.stream.schema))


def make_event(event_id, item, minutes, kind="rate", delay=timedelta(0)):
    event_time = NOON + timedelta(minutes=minutes)
    return (event_id, 1, item, kind, 5.0, event_time, event_time + delay)


def simulate_crash_before_commit(job, *streams):
    """Fail a micro-batch after it is written to the tables but before it is committed to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch, version):
        original_apply(batch, version)
        raise RuntimeError("stop")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="RuntimeError: stop"):
        job.catch_up(*streams)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_delivery_with_crash_matches_batch_result(
    spark, awkward_tables, folder, name
):
    inputs = InputTables(spark, awkward_tables)
    tables = (
        ["impressions", "rating_events"]
        if name == "stream_rating_attribution"
        else ["rating_events"]
    )
    sources = {table: ParquetSourceFolder(folder, table) for table in tables}
    streams = [source.stream for source in sources.values()]

    def deliver_buckets(*buckets):
        for table, source in sources.items():
            source.deliver(
                inputs.table(table).filter(
                    F.pmod(F.xxhash64("*"), F.lit(3)).isin(*buckets)
                )
            )

    deliver_buckets(0, 1)
    JOBS[name](folder, inputs).catch_up(*streams)
    deliver_buckets(1, 2)
    simulate_crash_before_commit(JOBS[name](folder, inputs), *streams)
    restarted_job = JOBS[name](folder, inputs)
    restarted_job.catch_up(*streams)
    assert_matches_sql(restarted_job.result(), awkward_tables, name)


def test_file_ingest_counts_and_quarantines_lines_exactly_once_after_crash(
    spark, awkward_tables, folder
):
    inputs = InputTables(spark, awkward_tables)
    source_dir = (folder / "arriving").path
    write_lines(inputs.table("rating_lines"), source_dir)
    simulate_crash_before_commit(
        FileIngest(folder, inputs.ratings()), read_lines_stream(spark, source_dir)
    )
    restarted_job = FileIngest(folder, inputs.ratings())
    restarted_job.catch_up(read_lines_stream(spark, source_dir))
    assert_matches_sql(
        restarted_job.result(), awkward_tables, "stream_ingest_rating_files"
    )
    rejects = query_cleaned_inputs(
        awkward_tables,
        "SELECT file_name, reason FROM parsed_lines WHERE reason <> 'blank'",
    )
    assert_rows(
        spark.read.parquet((folder / "quarantine").path).select("file_name", "reason"),
        rejects.to_numpy(),
    )


def test_late_event_merges_two_sessions(folder):
    source = ParquetSourceFolder(folder)
    job = RatingSessions(folder)
    source.deliver_events(
        make_event(1, item=7, minutes=0), make_event(2, item=8, minutes=60)
    )
    job.catch_up(source.stream)
    assert job.result().count() == 2
    source.deliver_events(make_event(3, item=7, minutes=30, delay=timedelta(days=90)))
    job.catch_up(source.stream)
    assert_rows(job.result(), [(1, NOON, NOON + timedelta(minutes=60), 3, 2, 8)])


def test_deleting_last_like_removes_user_key_from_store(spark, folder):
    vectors = spark.createDataFrame(
        [(7, [1.0]), (8, [2.0])], "id bigint, features array<float>"
    )
    source = ParquetSourceFolder(folder)
    job = ListRefresh(folder, FileStore(folder / "kv"), vectors, rank=1)
    source.deliver_events(make_event(1, item=7, minutes=0))
    job.catch_up(source.stream)
    assert_rows(job.store.read(), [("user:1", "8:2.000000")])
    source.deliver_events(make_event(2, item=7, minutes=1, kind="delete"))
    job.catch_up(source.stream)
    assert job.store.read().isEmpty()


def test_windows_deduplicate_redeliveries_and_count_delayed_first_deliveries(
    spark, folder
):
    source = ParquetSourceFolder(folder)
    job = ItemWindows(folder)
    on_time = make_event(1, item=7, minutes=0)
    at_cutoff = make_event(2, item=7, minutes=1, delay=timedelta(hours=24))
    late = make_event(3, item=7, minutes=2, delay=timedelta(days=9))
    for batch in ([on_time, late], [on_time, late, at_cutoff]):
        source.deliver_events(*batch)
        job.catch_up(source.stream)
    assert_rows(job.result(), [(NOON, 7, 2, 1, 5.0)])
    assert_rows(spark.read.parquet((folder / "late").path).select("event_id"), [(3,)])


def test_online_training_outperforms_frozen_model_on_future_ratings(
    spark, sample_tables, folder
):
    inputs = InputTables(spark, sample_tables)
    train_events = inputs.table("rating_events").filter("arrived_at < '2025-03-22'")
    job = OnlineTraining(folder, inputs.model())
    source = ParquetSourceFolder(folder)
    for predicate in ("arrived_at < '2025-03-11'", "arrived_at >= '2025-03-11'"):
        source.deliver(train_events.filter(predicate))
        job.catch_up(source.stream)
    holdout_events = inputs.rate_events().join(
        train_events, ["user_id", "item_id"], "anti"
    )
    metrics = compare_models(holdout_events, job.model(version=0), job.model()).first()
    assert metrics.n_events > 500 and metrics.new_rmse < 0.98 * metrics.stored_rmse
    assert spark.read.parquet((folder / "errors").path).count() == 2


def test_online_training_recovers_from_crash_promotes_models_and_ignores_superseded_ratings(
    spark, folder
):
    def create_job() -> OnlineTraining:
        users, items = (
            spark.range(key, key + 1).selectExpr("id", "array(1.5f) AS features")
            for key in (1, 7)
        )
        return OnlineTraining(
            folder, FactorModel(users, items, 1), user_inertia=2.25, release_every=1
        )

    source = ParquetSourceFolder(folder)
    source.deliver_events(make_event(2, item=7, minutes=5))
    simulate_crash_before_commit(create_job(), source.stream)
    job = create_job()
    assert job.registry.version_in_service() == "online-1"
    job.catch_up(source.stream)
    factors = sorted(job.result().collect())
    assert factors[1].features == pytest.approx([(1.5 + 5 / 1.5) / 2])

    source.deliver_events(
        (1, 1, 7, "rate", 1.0, NOON, NOON + timedelta(days=2)),
        make_event(2, item=7, minutes=5),
    )
    job.catch_up(source.stream)
    assert (
        sorted(job.result().collect()) == factors
        and job.registry.version_in_service() == "online-2"
    )


def test_rating_is_attributed_to_impression_logged_after_previous_run(
    spark, tmp_path, folder
):
    shown = [
        (1, 1, 8, 1, "control", NOON + timedelta(hours=12)),
        (2, 1, 7, 4, "control", NOON - timedelta(hours=1)),
    ]
    for logged in (shown[:1], shown):
        tables = write_tables(
            tmp_path / "in",
            impressions=logged,
            rating_events=[make_event(5, item=7, minutes=0)],
        )
        attributions = stream_rating_attribution(spark, tables, out_dir=folder.path)
    assert_rows(attributions, [(5, 2, 1, 7, 4, 3600)])


def test_single_event_batch_scans_small_fraction_of_state(spark, folder):
    job, n_pairs = ItemAverages(folder), 400_000
    changes = spark.range(n_pairs).selectExpr(
        "id AS user_id",
        "7L AS item_id",
        "1d AS rating",
        "timestamp_ntz'2025-03-01' AS event_time",
        "id AS event_id",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        job.apply(changes, 1)
    update = changes.filter("user_id = 5").withColumns(
        {"rating": F.lit(5.0), "event_id": F.col("event_id") + n_pairs}
    )
    assert (
        0 < count_scanned_rows(job.pairs.of(update.select("user_id"))) <= n_pairs / 10
    )
    job.apply(update, 2)
    assert_rows(job.result(), [(7, n_pairs, 1, 1 + 4 / n_pairs)])


def test_directory_table_is_streamed_in_place(spark, awkward_tables, tmp_path, folder):
    events = InputTables(spark, awkward_tables).table("rating_events")
    tables = str(tmp_path / "in")
    for parity in range(2):
        events.filter(F.col("event_id") % 2 == parity).write.mode("append").parquet(
            f"{tables}/rating_events.parquet"
        )
        assert_matches_sql(
            stream_item_averages(spark, tables, out_dir=folder.path),
            tables,
            "stream_item_averages",
        )
    assert "inbox" not in folder.names()
