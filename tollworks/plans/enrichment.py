"""Record enrichment: which customer and vehicle records need filling in, and in what order?

Vendor deliveries fill gaps in the customer master (master values first).  Active tax ids
are ranked by their last active month; lists of customers lacking income, occupation or
other fields are sent for enrichment in priority order, payers first; vehicles of active
owners are numbered and split into deliveries.

Tax ids arrive formatted in many ways, so every match uses the normalised key: digits
only, leading zeros dropped.  Rankings over the whole table use the global numbering
operator, not a single-partition window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.functions import (
    blank_to_null, matches_any, month_start, norm_lower, norm_upper, strip_accents, tax_digits, tax_is_person, tax_key, ts_lit,
)
from tollworks.operators.sequence import global_sequence
from tollworks.session import fresh_output_dir
from tollworks.sources.storage import export_csv, replace_by_key, write_table
from tollworks.sources.tables import Tables

DEFAULT_AS_OF = "2025-01-01"
FIELDS = ["income_band", "occupation", "tax_status", "postcode"]
# Tax status words a vendor may deliver; anything else is treated as unknown (NULL).
VALID_TAX_STATUS = ("regular", "suspended", "cancelled", "pending", "unknown")
# Plans that charge a monthly fee.
FEE_PLANS = ("monthly basic", "annual plus", "fleet flex")
# Waiver wording that marks a zero-percent waiver as a fee exemption.
EXEMPTION_WORDS = ("isen", "mensalidade")
# Wildcard patterns of waiver wording and plan names for lists of waived subscriptions.
WAIVER_WORDING = ("%isencao%", "%isenção%", "%isen%", "%insen%", "%vitalicio%", "%vitalíci%")
WAIVER_PLANS = ("%monthly%", "flex", "digital")
COBRAND = "cobrand"
DEFAULT_CAP = 50_000
DEFAULT_CUT = 700_000
WAVES = ("active_no_income", "active_no_occupation", "inactive_no_income")


def tax_keys_of(customers: DataFrame) -> DataFrame:
    """Digits, matching key and person flag of each customer's tax id."""
    return customers.select("customer_id", tax_digits("tax_id").alias("digits"), tax_key("tax_id").alias("tax_key"),
                            tax_is_person("tax_id").alias("is_person"))


def vendor_values(deliveries: DataFrame) -> DataFrame:
    """Per tax key and field: the non-NULL value of the latest delivery (ties: greatest)."""
    d = deliveries.distinct().withColumn("tax_key", tax_key("tax_id")).filter(F.col("tax_key").isNotNull())
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("delivered_on").alias("d"), F.col(f).alias("v"))))
            .alias(f) for f in FIELDS]
    per_key = d.groupBy("tax_key").agg(*aggs)
    return per_key.select("tax_key", *[F.col(f + ".v").alias("vendor_" + f) for f in FIELDS])


def enriched_master(customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Customers with income, occupation and postcode filled (master first, '' as NULL,
    income and occupation lower-cased) and status kept only when the vendor's is valid."""
    base = customers.withColumn("tax_key", tax_key("tax_id"))
    joined = base.join(vendor_values(deliveries), on="tax_key", how="left")

    def fill(f: str, lower: bool):
        v = blank_to_null(F.coalesce(F.col(f), F.col("vendor_" + f)))
        return (F.lower(v) if lower else v).alias(f)

    status = F.lower(F.col("vendor_tax_status"))
    return joined.select(
        "customer_id", "tax_key", fill("income_band", True), fill("occupation", True),
        F.when(status.isin(*VALID_TAX_STATUS), status).alias("tax_status"), fill("postcode", False),
        "tax_id")


MASTER_COLUMNS = ["customer_id", "tax_key", "income_band", "occupation", "tax_status", "postcode"]


def last_active_months(active_base: DataFrame, subs: DataFrame) -> DataFrame:
    """Per tax key outside the co-brand: last active month, the alphabetically first
    segment of that month, and a sequence by month then tax key, both descending."""
    keyed = subs.select("subscription_id", tax_key("tax_id").alias("tax_key")).filter(F.col("tax_key").isNotNull())
    rows = (active_base.select("subscription_id", norm_lower("segment").alias("segment"),
                               month_start("active_on").alias("month"))
            .filter(F.col("segment") != COBRAND)
            .join(keyed, on="subscription_id", how="inner"))
    per_month = rows.groupBy("tax_key", "month").agg(F.min("segment").alias("segment"))
    per_key = per_month.groupBy("tax_key").agg(F.max(F.struct("month", "segment")).alias("_m"))
    last = per_key.select("tax_key", F.col("_m.month").alias("last_month"), F.col("_m.segment").alias("segment"))
    return global_sequence(last, [F.col("last_month").desc(), F.col("tax_key").desc()]).select(
        "tax_key", "last_month", "segment", F.col("seq").cast("long").alias("seq"))


def waves_of(master: DataFrame, active: DataFrame, caps: dict | None = None) -> DataFrame:
    """(wave, tax_key) for the three enrichment lists; optional per-wave caps keep the
    first tax keys in ascending order."""
    keyed = master.filter(F.col("tax_key").isNotNull()).select("tax_key", "income_band", "occupation")
    flagged = keyed.join(active.select("tax_key").distinct().withColumn("_active", F.lit(True)),
                         on="tax_key", how="left")
    act = F.coalesce(F.col("_active"), F.lit(False))
    conds = {
        "active_no_income": act & F.col("income_band").isNull(),
        "active_no_occupation": act & F.col("occupation").isNull(),
        "inactive_no_income": ~act & F.col("income_band").isNull(),
    }
    parts = []
    for wave in WAVES:
        part = flagged.filter(conds[wave]).select(F.lit(wave).alias("wave"), "tax_key").distinct()
        cap = (caps or {}).get(wave)
        if cap is not None:
            part = part.orderBy("tax_key").limit(int(cap))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def waiver_flags(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions with ``exempt`` and ``offer`` flags of their fee waiver."""
    pct = F.col("waiver_pct")
    text = F.lower(strip_accents("waiver_text"))
    wording = reduce(lambda a, b: a | b, [text.contains(w) for w in EXEMPTION_WORDS])
    now = ts_lit(as_of)
    in_force = (now >= F.col("waiver_from")) & (F.col("waiver_to").isNull() | (now < F.col("waiver_to")))
    exempt = pct.isNotNull() & ((pct == 100) | ((pct == 0) & F.coalesce(wording & in_force, F.lit(False))))
    offer = (pct > 0) & (pct < 100)
    return subs.withColumn("exempt", F.coalesce(exempt, F.lit(False))).withColumn("offer", F.coalesce(offer, F.lit(False)))


def on_fee_plan():
    return norm_lower("plan").isin(*FEE_PLANS)


def exemptions(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exempt subscriptions on fee plans."""
    flagged = waiver_flags(subs, as_of)
    return flagged.filter(F.col("exempt") & on_fee_plan()).select(
        "subscription_id", tax_key("tax_id").alias("tax_key"), "waiver_pct")


def payers(subs: DataFrame, active_base: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tax key on fee plans outside co-brand: first start, latest plan, still paying."""
    cobrand = active_base.filter(F.col("cobrand_billed") == 1).select("subscription_id").distinct()
    cut = ts_lit(as_of)
    base = (waiver_flags(subs, as_of)
            .filter((F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= cut)) & on_fee_plan())
            .withColumn("tax_key", tax_key("tax_id")).filter(F.col("tax_key").isNotNull())
            .join(cobrand, on="subscription_id", how="left_anti"))
    pays = ((F.col("waiver_pct").isNull() | (F.col("waiver_to") < cut)) & ~F.col("exempt"))
    return base.groupBy("tax_key").agg(
        F.min("started_at").alias("first_started"),
        F.max(F.struct("started_at", "subscription_id", "plan")).alias("_latest"),
        F.bool_or(F.coalesce(pays, F.lit(False))).alias("paying"),
    ).select("tax_key", "first_started", F.col("_latest.plan").alias("latest_plan"), "paying")


def priority_of(master: DataFrame, customers: DataFrame, paying: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Group 1 payers, group 2 lacking income and occupation (first ``cap`` keys), group 3
    lacking any field; all from persons' tax keys.  Groups overlap."""
    persons = tax_keys_of(customers).filter(F.col("is_person")).select("customer_id")
    rows = master.filter(F.col("tax_key").isNotNull()).join(persons, on="customer_id", how="left_semi")
    per_key = rows.groupBy("tax_key").agg(
        F.bool_or(F.col("income_band").isNull()).alias("_no_income"),
        F.bool_or(F.col("occupation").isNull()).alias("_no_occupation"),
        F.bool_or(reduce(lambda a, b: a | b, [F.col(f).isNull() for f in FIELDS])).alias("_no_any"))
    g1 = per_key.join(paying.filter(F.col("paying")).select("tax_key"), on="tax_key", how="left_semi").select("tax_key")
    g2 = (per_key.filter(F.col("_no_income") & F.col("_no_occupation")).select("tax_key")
          .orderBy("tax_key").limit(int(cap)))
    g3 = per_key.filter(F.col("_no_any")).select("tax_key")
    groups = (g1.withColumn("grp", F.lit(1)).unionByName(g2.withColumn("grp", F.lit(2)))
              .unionByName(g3.withColumn("grp", F.lit(3))))
    flags = (per_key.select("tax_key")
             .join(g1.withColumn("in_group1", F.lit(True)), on="tax_key", how="left")
             .join(g2.withColumn("in_group2", F.lit(True)), on="tax_key", how="left"))
    return groups.join(flags, on="tax_key", how="inner").select(
        F.col("grp").cast("int").alias("grp"), "tax_key",
        F.coalesce(F.col("in_group1"), F.lit(False)).alias("in_group1"),
        F.coalesce(F.col("in_group2"), F.lit(False)).alias("in_group2"))


def vehicles_of(subs: DataFrame, active: DataFrame, cut: int = DEFAULT_CUT) -> DataFrame:
    """One row per plate of an active owner, numbered by plate and split every ``cut``."""
    v = (subs.filter(F.col("plate").isNotNull())
         .select(norm_upper("plate").alias("plate"), tax_key("tax_id").alias("tax_key"), "subscription_id",
                 norm_lower("vehicle_class").alias("vehicle_class"))
         .join(active.select("tax_key", "last_month"), on="tax_key", how="inner"))
    per_owner = v.groupBy("plate", "tax_key").agg(
        F.max("last_month").alias("last_month"),
        F.max(F.struct("subscription_id", "vehicle_class")).alias("_veh"))
    per_plate = per_owner.groupBy("plate").agg(F.min(F.struct("last_month", "tax_key", "_veh")).alias("_o"))
    owners = per_plate.select("plate", F.col("_o.tax_key").alias("tax_key"),
                              F.col("_o._veh.vehicle_class").alias("vehicle_class"))
    numbered = global_sequence(owners, [F.col("plate").asc()])
    return numbered.select("plate", "tax_key", "vehicle_class", F.col("seq").cast("long").alias("seq"),
                           (F.expr(f"(seq - 1) div {int(cut)}") + 1).cast("int").alias("delivery"))


# ---------------------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------------------

def tax_id_keys(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tax-id keys and the person flag of every customer."""
    return tax_keys_of(Tables(spark, root).customers)


def upsert_master(spark: SparkSession, root: str, master_path: str) -> DataFrame:
    """Enrich the customers and upsert them into the master table by customer id."""
    t = Tables(spark, root)
    enriched = enriched_master(t.customers, t.vendor_delivery).select(*MASTER_COLUMNS)
    replace_by_key(spark, enriched, master_path, ["customer_id"])
    return spark.read.parquet(master_path)


def enrich_master(spark: SparkSession, root: str) -> DataFrame:
    """Customers' income, occupation, status and postcode filled from vendor deliveries."""
    return upsert_master(spark, root, fresh_output_dir(spark, "enrich_master") + "/customer_master")


def last_active_month(spark: SparkSession, root: str) -> DataFrame:
    """Last active month, its first segment and a sequence per tax key outside co-brand."""
    t = Tables(spark, root)
    return last_active_months(t.active_base, t.subscriptions)


def enrichment_waves(spark: SparkSession, root: str) -> DataFrame:
    """The three enrichment lists."""
    t = Tables(spark, root)
    return waves_of(enriched_master(t.customers, t.vendor_delivery), last_active_months(t.active_base, t.subscriptions))


def fee_waivers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exempt subscriptions on fee plans."""
    return exemptions(Tables(spark, root).subscriptions, as_of)


def paying_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tax id on fee plans outside co-brand: first start, latest plan, still paying."""
    t = Tables(spark, root)
    return payers(t.subscriptions, t.active_base, as_of)


def priority_groups(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, cap: int = DEFAULT_CAP) -> DataFrame:
    """Enrichment priority groups of persons' tax keys."""
    t = Tables(spark, root)
    return priority_of(enriched_master(t.customers, t.vendor_delivery), t.customers,
                       payers(t.subscriptions, t.active_base, as_of), cap)


def vehicle_worklist(spark: SparkSession, root: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Vehicles of active owners, numbered and split into deliveries (one folder each)."""
    t = Tables(spark, root)
    out = fresh_output_dir(spark, "vehicle_worklist")
    write_table(vehicles_of(t.subscriptions, last_active_months(t.active_base, t.subscriptions), cut),
                out + "/vehicles", partition_by=["delivery"])
    return spark.read.parquet(out + "/vehicles").select(
        "plate", "tax_key", "vehicle_class", "seq", F.col("delivery").cast("int").alias("delivery"))


def waiver_wording_match(spark: SparkSession, root: str, wording=WAIVER_WORDING, plans=WAIVER_PLANS) -> DataFrame:
    """Subscriptions whose waiver wording and plan name each match one of the patterns, in any case."""
    return (Tables(spark, root).subscriptions
            .filter(matches_any(F.lower("waiver_text"), wording) & matches_any(F.lower("plan"), plans))
            .select("subscription_id", "plan", "waiver_text"))


def run_enrichment(spark: SparkSession, root: str, out_dir: str, as_of=DEFAULT_AS_OF, cap: int = DEFAULT_CAP,
                   cut: int = DEFAULT_CUT) -> DataFrame:
    """Monthly run: upsert the master, then write and export every delivery list.

    Layout under ``out_dir``: ``customer_master``, ``last_active_month``, ``waves/wave=...``,
    ``priority_groups``, ``vehicles/delivery=...`` and a CSV export of each list in
    ``export/``.  A rerun with the same inputs rewrites identical content.
    """
    t = Tables(spark, root)
    master = upsert_master(spark, root, out_dir + "/customer_master")
    write_table(last_active_months(t.active_base, t.subscriptions), out_dir + "/last_active_month")
    active = spark.read.parquet(out_dir + "/last_active_month")
    write_table(waves_of(master, active), out_dir + "/waves", partition_by=["wave"])
    write_table(priority_of(master, t.customers, payers(t.subscriptions, t.active_base, as_of), cap),
                out_dir + "/priority_groups")
    write_table(vehicles_of(t.subscriptions, active, cut), out_dir + "/vehicles", partition_by=["delivery"])
    groups = spark.read.parquet(out_dir + "/priority_groups")
    export_csv(groups, out_dir + "/export/priority_groups")
    export_csv(spark.read.parquet(out_dir + "/waves"), out_dir + "/export/waves")
    export_csv(spark.read.parquet(out_dir + "/vehicles"), out_dir + "/export/vehicles")
    return groups


def enrichment_delivery(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The monthly enrichment run; returns the priority groups it delivered."""
    return run_enrichment(spark, root, fresh_output_dir(spark, "enrichment_delivery"), as_of)
