"""Gold tables, SQL access and the scheduled monitors."""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import episodes, gold
from sensorlake.operators.alerts import decode_alerts
from sensorlake.operators.features import rolling_features
from sensorlake.operators.series import SERIES_KEYS
from sensorlake.plans import gold as gold_jobs
from sensorlake.plans import monitor
from sensorlake.plans.features import build_features
from sensorlake.plans.silver import import_readings
from sensorlake.plans.training import train_feature_model
from sensorlake.primitives.relational import null_safe_join, union_all
from sensorlake.queries.capture import AS_OF, Capture
from sensorlake.sources import catalog, lake
from sensorlake.sources.models import load_model
from sensorlake.sources.topic import open_topic

ANOMALIES_BETWEEN = """
    SELECT device_id, event_ts, coalesce(metric_text, metric) AS metric, value,
           coalesce(site_text, site) AS site, event_date
    FROM IDENTIFIER(:silver)
    WHERE is_anomaly AND event_date BETWEEN :date_from AND :date_to
"""
ROWS_PER_DATE = """
    SELECT :name AS table_name, event_date, count(*) AS row_count
    FROM IDENTIFIER(:table)
    GROUP BY event_date
"""


def gold_aggregates_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of daily KPIs, so that dashboards do not have to scan Silver.

    Returns one row per date, site and metric, with reading, device and anomaly counts and summary
    statistics of the finite values.
    """
    capture = Capture(spark, data_dir)
    gold_jobs.build_aggregates(
        spark, capture.path("silver_readings"), capture.output("gold")
    )
    return lake.gold_aggregates_table(spark, capture.output("gold")).read()


def gold_anomalies_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all of Silver with the saved model and write the detected anomalies to a Gold table.

    Returns one row per reading that scores above the model's threshold, whether or not a rule
    flags it.
    """
    capture = Capture(spark, data_dir)
    anomalies_path = capture.output("gold")
    gold_jobs.build_anomalies(
        spark, capture.path("silver_readings"), data_dir, anomalies_path
    )
    return lake.gold_anomalies_table(spark, anomalies_path).read()


def gold_hourly_device_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs per series, for drilling down from the daily table.

    Returns one row per series and hour with readings, including the hour's last finite value.
    """
    return gold.hourly_device_kpis(Capture(spark, data_dir).silver())


def gold_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies and affected devices over a cube of date, site and metric.

    `all_dates`, `all_sites` and `all_metrics` distinguish subtotals from groups with a null key.
    Distinct device counts are exact at every level.
    """
    return gold.kpi_rollup(Capture(spark, data_dir).silver())


def top_anomalous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five devices with the most rule-based anomalies per site and day, for inspection.

    `place` is the 1-based rank, with ties broken by device ID.
    """
    return gold.top_anomalous_devices(Capture(spark, data_dir).silver())


def site_wide_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents that affect a whole site rather than a single device.

    Returns one row per run of consecutive clock hours in each of which at least two devices, and
    at least 25% of reporting devices, have anomalies.
    """
    return episodes.site_incidents(Capture(spark, data_dir).silver())


def daily_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule monitor once: discover partitions, count the day's anomalies and alert.

    Silver is loaded after it is registered. Returns one row for `AS_OF`, whose `message` is null
    if there are no anomalies.
    """
    capture = Capture(spark, data_dir)
    database = capture.register({"silver": capture.output("silver")})
    import_readings(spark, capture.path("silver_readings"), capture.output("silver"))
    return monitor.monitor_rules(spark, database, capture.output("alerts"), AS_OF)


def model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model monitor once: score the latest features, write the anomalies and alert.

    The features are built after their table is registered. Returns one summary row for the latest
    feature date on or before `AS_OF`, or no rows if there is no such date.
    """
    capture = Capture(spark, data_dir)
    paths = {name: capture.output(name) for name in ("features", "gold_anomalies")}
    database = capture.register(paths)
    build_features(spark, capture.path("silver_readings"), paths["features"])
    alerts_path = capture.output("alerts")
    topic = capture.output("topic")
    return monitor.monitor_model(spark, database, data_dir, alerts_path, AS_OF, topic)


def feature_model_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model monitor on rolling features: load the model, score, write anomalies and notify.

    The features and model are saved first, then the monitor runs twice to check idempotency.
    Returns one row per scored data point, with its Gold row count (`gold_rows`) and the number of
    notifications on the topic (`notices`). The rerun must not raise either count above one.
    """
    capture = Capture(spark, data_dir)
    paths = {name: capture.output(name) for name in ("features", "gold_anomalies")}
    model_path, alerts_path, topic = map(capture.output, ("model", "alerts", "topic"))
    database = capture.register(paths)
    build_features(spark, capture.path("silver_readings"), paths["features"])
    train_feature_model(spark, paths["features"], model_path, columns=())
    for _ in range(2):
        monitor.monitor_model(spark, database, model_path, alerts_path, AS_OF, topic)

    model = load_model(spark, model_path)
    join_keys = [*SERIES_KEYS, "event_ts"]
    scored = model.mark_outliers(
        model.score(catalog.latest_features(spark, database, AS_OF))
    )
    gold_counts = (
        catalog.read_table(spark, database, "gold_anomalies").groupBy(join_keys).count()
    )
    sent_alerts = decode_alerts(open_topic(topic).messages(spark))
    notification_count, message = sent_alerts.agg(
        F.count("*"), F.max("message")
    ).first()
    return null_safe_join(scored, gold_counts, join_keys, "left").select(
        *join_keys,
        "event_date",
        *model.features,
        "score",
        "threshold",
        F.zeroifnull("count").alias("gold_rows"),
        F.lit(notification_count).cast("long").alias("notices"),
        F.lit(message).cast("string").alias("message"),
    )


def silver_sql_anomaly_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings that triggered the last three days' alerts, using parameterised SQL.

    Returns one row per anomalous reading in the registered Silver table.
    """
    capture = Capture(spark, data_dir)
    import_readings(spark, capture.path("silver_readings"), capture.output("silver"))
    database = capture.register({"silver": capture.output("silver")})
    parameters = {
        "silver": catalog.table_name(database, "silver"),
        "date_from": date(2024, 1, 28),
        "date_to": AS_OF,
    }
    return catalog.query_tables(spark, ANOMALIES_BETWEEN, parameters)


def lake_tables_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the Silver, feature and Gold tables in the catalog and recover new partitions.

    The last day is written after registration. Returns one row per table and date, with the row
    count visible to SQL after partition recovery.
    """
    capture = Capture(spark, data_dir)
    silver = capture.silver()
    table_data = {
        "silver": silver,
        "features": rolling_features(silver),
        "gold_aggregates": gold.compute_kpis(silver),
        "gold_anomalies": load_model(spark, data_dir).hits(silver),
    }
    tables = {
        name: catalog.LAKE_TABLES[name](spark, capture.output(name))
        for name in table_data
    }

    with ExitStack() as stack:
        last_day_data = {
            name: stack.enter_context(
                tables[name].append_all_but(df, AS_OF, covering=silver)
            )
            for name, df in table_data.items()
        }
        database = capture.register(
            {name: table.path for name, table in tables.items()}
        )
        for name, df in last_day_data.items():
            tables[name].append(df)
    catalog.recover_partitions(spark, database, *tables)

    param_sets = (
        {"name": name, "table": catalog.table_name(database, name)} for name in tables
    )
    return union_all(
        catalog.query_tables(spark, ROWS_PER_DATE, params) for params in param_sets
    )
