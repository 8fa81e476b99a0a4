"""Jobs: cleaned tables, integrity checks, profiling, responses, segments.

Each job takes a session and the folder holding the raw Parquet tables and
returns a DataFrame. Jobs that produce a cleaned table also store it (see
``plans.sinks``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.config import ensure_checkpoint_dir
from promoscope.functions.metrics import EVENT_KINDS, OFFER_EVENTS, TRANSACTION
from promoscope.operators import approx as A
from promoscope.operators import demographics as D
from promoscope.operators import events as E
from promoscope.operators import impute as I
from promoscope.operators import integrity as G
from promoscope.operators import profile as P
from promoscope.operators import response as S
from promoscope.operators import segment as M
from promoscope.plans.event_log import processed, processed_by_member, processed_location
from promoscope.plans.sinks import publish_table, save_table, stored_once
from promoscope.sources.tables import PROCESSED_EVENTS_SCHEMA, RAW_TABLES, Tables, read_table, table_file

PROCESSED_EVENTS_TABLE = "processed_events"
PROCESSED_CUSTOMERS_TABLE = "processed_customers"


# ---------------------------------------------------------------- cleaned tables

def process_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log, flag completions and store the processed events as
    catalog table ``processed_events``, apart by day."""
    return publish_table(spark, processed_location(spark, data_dir), PROCESSED_EVENTS_TABLE, PROCESSED_EVENTS_SCHEMA)


def processed_events_by_day(spark: SparkSession, data_dir: str, first_day: int | None = None,
                            last_day: int | None = None) -> DataFrame:
    """The stored processed log, or a range of its days, of which only the files
    are read. It is stored anew when the raw log or the offers change."""
    return processed(spark, data_dir, first_day, last_day)


def _clean_stored(spark: SparkSession, data_dir: str) -> str:
    # Repair draws random noise: storing the repaired members once makes every
    # report and model of this input see the same rows.
    return stored_once(spark, PROCESSED_CUSTOMERS_TABLE, [table_file(data_dir, "reward_customers")],
                       lambda path: I.clean_customers(Tables(spark, data_dir).customers).write.parquet(path))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair member profiles and store them as catalog table
    ``processed_customers``."""
    return publish_table(spark, _clean_stored(spark, data_dir), PROCESSED_CUSTOMERS_TABLE)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_clean_stored(spark, data_dir))


def impute_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing genders drawn from the observed shares."""
    return I.impute_category(Tables(spark, data_dir).customers.select("customer_id", "gender"), "gender")


def impute_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled income (the age model's input)."""
    return I.impute_income_median(Tables(spark, data_dir).customers)


def impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid ages replaced by a forest prediction plus noise."""
    return I.impute_age(Tables(spark, data_dir).customers)


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing incomes filled by a forest prediction on repaired age plus noise."""
    return I.impute_income(Tables(spark, data_dir).customers)


# ---------------------------------------------------------------- integrity

def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed events whose member or offer key has no parent."""
    t = Tables(spark, data_dir)
    return G.orphans(processed(spark, data_dir), t.customers, t.offers)


def cascade_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply member changes to the processed events and member table; store
    both, the events as catalog table ``processed_events``, and return the events."""
    t = Tables(spark, data_dir)
    ev, members = G.cascade_member_changes(processed(spark, data_dir), t.customers, t.member_changes)
    save_table(members, "members_after_changes")
    return save_table(ev, PROCESSED_EVENTS_TABLE)


def cascade_offer_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply offer revisions to the processed events and offer table; store
    both, the events as catalog table ``processed_events``, and return the events."""
    t = Tables(spark, data_dir)
    ev, offers = G.cascade_offer_revisions(processed(spark, data_dir), t.offers, t.offer_revisions)
    save_table(offers, "offers_after_revisions")
    return save_table(ev, PROCESSED_EVENTS_TABLE)


def payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event name whose payload or name cannot be read for its kind."""
    raw = Tables(spark, data_dir).events
    parsed = E.parse_event_payloads(raw)
    ev = F.col("event")
    problem = (~ev.isin(*EVENT_KINDS)) \
        | (ev.isin(*OFFER_EVENTS) & F.col("offer_id").isNull()) \
        | ((ev == TRANSACTION) & F.col("amount").isNull())
    return parsed.filter(problem).groupBy("event").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("n_customers"))


# ---------------------------------------------------------------- profiling

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and non-NULL counts of the five raw tables."""
    return P.table_profile({name: read_table(spark, data_dir, name) for name in RAW_TABLES})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the processed events and the repaired members."""
    return P.null_counts({"events": processed(spark, data_dir), "customers": _clean(spark, data_dir)})


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of member age and income as given."""
    return P.describe(Tables(spark, data_dir).customers, ["age", "income"])


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each gender code."""
    return P.value_counts(Tables(spark, data_dir).customers, "gender")


def gender_shares_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender shares before and after imputation."""
    cu = Tables(spark, data_dir).customers
    return P.compare_distribution(cu, I.impute_category(cu.select("customer_id", "gender"), "gender"),
                                  "gender")


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and members per exact event name."""
    return P.event_counts(Tables(spark, data_dir).events)


def income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 1st/99th percentiles of known income."""
    return P.quantiles(Tables(spark, data_dir).customers, "income",
                       {"p01": 0.01, "median": 0.5, "p99": 0.99})


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ages in 50 equal-width bins."""
    return P.histogram(Tables(spark, data_dir).customers, "age", 50)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of age and income."""
    return P.box_stats(Tables(spark, data_dir).customers, ["age", "income"])


def event_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows per day and event name, zero-filled."""
    return P.event_counts_by_day(processed(spark, data_dir))


def age_income_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of age and income on a 20 x 20 grid."""
    return P.density_grid(Tables(spark, data_dir).customers, "age", "income", 20)


# ---------------------------------------------------------------- responses

def response_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.response_pairs(processed(spark, data_dir))


def response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.response_summary(processed(spark, data_dir))


def response_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.response_histogram(processed(spark, data_dir))


def response_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.response_by_segment(processed_by_member(spark, data_dir), Tables(spark, data_dir).customers)


def response_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.response_by_type(processed_by_member(spark, data_dir), Tables(spark, data_dir).offers)


def rank_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rank_by_speed(response_by_type(spark, data_dir))


def segment_offer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.segment_offer_rates(processed_by_member(spark, data_dir), t.customers, t.offers)


def segment_offer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.segment_offer_matrix(segment_offer_rates(spark, data_dir))


def segment_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.segment_mean_rates(segment_offer_rates(spark, data_dir))


def top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_combinations(segment_offer_rates(spark, data_dir))


def latest_receipt_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_receipt_response(processed(spark, data_dir))


def completion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.completion_revenue(processed(spark, data_dir), Tables(spark, data_dir).offers)


# ---------------------------------------------------------------- segments

def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.customer_features(_clean(spark, data_dir), D.customer_spend(processed_by_member(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.standardize(customer_features(spark, data_dir))


def _z(spark: SparkSession, data_dir: str) -> DataFrame:
    # The repaired members feed several model fits: store them once so every
    # fit reads the same rows and a lost executor re-reads instead of re-fitting.
    # The features are stored too, as their means and deviations are needed first.
    ensure_checkpoint_dir(spark)
    return M.standardize(customer_features(spark, data_dir).checkpoint()).checkpoint()


def _sweep_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with their cluster for each number of clusters, fitted once for both sweeps."""
    def write(path: str) -> None:
        z = _z(spark, data_dir)
        M.sweep_labels(z, M.sweep_models(z)).write.parquet(path)

    inputs = [table_file(data_dir, n) for n in ("reward_events", "reward_offers", "reward_customers")]
    return spark.read.parquet(stored_once(spark, "cluster_labels", inputs, write))


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.elbow_sweep(_sweep_labels(spark, data_dir))


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.silhouette_sweep(_sweep_labels(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cluster_customers(_z(spark, data_dir))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pca_projection(_z(spark, data_dir))


def tag_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    clean = _clean(spark, data_dir)
    feats = M.customer_features(clean, D.customer_spend(processed_by_member(spark, data_dir)))
    clusters = M.cluster_customers(M.standardize(feats).checkpoint())
    return M.tag_segments(processed(spark, data_dir), clusters, clean)


def response_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.response_by_cluster(processed_by_member(spark, data_dir), cluster_customers(spark, data_dir))


# ---------------------------------------------------------------- approximate

def approx_reach_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_reach_by_type(processed(spark, data_dir), Tables(spark, data_dir).offers)


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_response_quantiles(processed(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_spend_quantiles(D.customer_spend(processed_by_member(spark, data_dir)))
