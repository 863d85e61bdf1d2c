"""Credit features: how does each customer borrow and repay?

A prepaid account lends usage on credit when its balance is at or below zero.  From the
ledger we derive each customer's last usage and its context, counts of loans and usage by
type, mean balances, and how long repayment takes.  The result is one feature row per
customer for the late-repayment model.

The ledger is the large, skewed table (one fleet account holds about a tenth of it).  Every
per-customer figure is therefore aggregated per subscription first (partial aggregation on
the map side), joined to the subscription table, and only then rolled up per customer.  The
loan-to-payment match uses the bucketed as-of operator instead of a window over a whole
account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.functions import as_date, date_lit, day_boundaries, norm_lower, norm_upper, ts_lit
from tollworks.operators.asof import DEFAULT_BUCKET_WIDTH, nearest_marker
from tollworks.operators.joins import bounded_broadcast, latest_per_key
from tollworks.session import fresh_output_dir, materialize
from tollworks.sources.storage import write_table
from tollworks.sources.tables import Tables

DEFAULT_AS_OF = "2025-01-01"
HISTORY_START = dt.date(2019, 1, 1)
# Mean payback days above which a customer counts as a late payer (the model's label).
LATE_PAYBACK_DAYS = 15

# Ledger operation types.
USAGE_TYPES = (7, 14, 22, 23, 43)
HIGHWAY_TYPES = (7, 22)
PARKING_TYPES = (14,)
MEMBERSHIP_TYPES = (23, 43)
TOP_UP = 1
CREDIT_TYPES = (1, 50)  # top-up and refund add to the balance; every other type subtracts


def _in(c: str, values) -> Column:
    return F.col(c).isin(*values)


def signed_amount() -> Column:
    return F.when(_in("op_type", CREDIT_TYPES), F.col("amount")).otherwise(-F.col("amount"))


def balance_after() -> Column:
    """Balance after an entry: balance before plus the signed amount (NULL if unknown)."""
    return (F.col("balance_before") + signed_amount()).cast("decimal(18,2)")


def is_loan() -> Column:
    """Usage taken while the balance stood at or below zero (NULL balance: no loan)."""
    return _in("op_type", USAGE_TYPES) & (F.col("balance_before") <= 0)


def is_payment() -> Column:
    """A top-up made while the balance was negative."""
    return (F.col("op_type") == TOP_UP) & (F.col("balance_before") < 0)


def history(ledger: DataFrame, since=HISTORY_START) -> DataFrame:
    return ledger.filter(F.col("occurred_at") >= ts_lit(since))


def owners(subs: DataFrame) -> DataFrame:
    return subs.select("subscription_id", "customer_id")


def entries_of(customers: DataFrame, ledger: DataFrame, subs: DataFrame) -> DataFrame:
    """All ledger entries of the subscriptions of some customers.

    Every figure of a customer rests on that customer's own entries, so features built from these equal
    those built from the whole ledger."""
    wanted = owners(subs).join(customers.select("customer_id"), on="customer_id", how="left_semi")
    chosen = bounded_broadcast(materialize(wanted.select("subscription_id")))
    return ledger.join(chosen, on="subscription_id", how="left_semi")


# ---------------------------------------------------------------------------------------
# Last transaction and its context
# ---------------------------------------------------------------------------------------

LAST_FIELDS = ["subscription_id", "occurred_at", "op_type", "amount", "balance_before", "plate"]


def last_usage(ledger: DataFrame, subs: DataFrame, since=HISTORY_START) -> DataFrame:
    """Each customer's usage entry with the greatest entry id since ``since``."""
    usage = history(ledger, since).filter(_in("op_type", USAGE_TYPES))
    per_sub = latest_per_key(usage, ["subscription_id"], ["entry_id"],
                             ["occurred_at", "op_type", "amount", "balance_before", "plate"])
    joined = per_sub.join(owners(subs), on="subscription_id", how="inner")
    per_customer = latest_per_key(joined, ["customer_id"], ["entry_id"], LAST_FIELDS)
    return per_customer.withColumn("covered", F.col("balance_before") >= F.col("amount"))


def credit_days(last: DataFrame, ledger: DataFrame) -> DataFrame:
    """Days since the account last stood at or below zero before the last transaction.

    Candidates are the subscription's entries with balance_before <= 0 strictly earlier
    than the last transaction; the one with the greatest entry id is taken.  NULL with no
    candidate, 0 when the last transaction was not covered.  There is at most one last
    transaction per subscription, so the join emits at most one row per candidate; a hot
    account is split by the adaptive skew join and its rows are reduced by partial
    aggregation before the shuffle on customer.
    """
    probe = last.select("customer_id", "subscription_id", F.col("occurred_at").alias("_t"))
    cand = (ledger.filter(F.col("balance_before") <= 0)
            .select("subscription_id", F.col("entry_id").alias("_c_id"), F.col("occurred_at").alias("_c_at")))
    best = (probe.join(cand, on="subscription_id", how="inner")
            .filter(F.col("_c_at") < F.col("_t"))
            .groupBy("customer_id").agg(F.max(F.struct("_c_id", "_c_at")).alias("_cand")))
    out = last.join(best, on="customer_id", how="left")
    days = (F.when(F.col("_cand").isNull(), F.lit(None))
            .when(~F.coalesce(F.col("covered"), F.lit(False)), F.lit(0))
            .otherwise(day_boundaries(F.col("_cand._c_at"), F.col("occurred_at"))))
    return out.select("customer_id", "subscription_id", days.cast("int").alias("days_in_credit"))


def subscription_ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per subscription: its latest entry (balance after it) and its latest top-up."""
    return ledger.groupBy("subscription_id").agg(
        F.max(F.struct("entry_id", balance_after().alias("balance"))).alias("_last"),
        F.max(F.when(F.col("op_type") == TOP_UP, F.struct("entry_id", "paid_by_card"))).alias("_top"))


def vehicles_by_plate(subs: DataFrame) -> DataFrame:
    """Per normalised plate: class and axles of the subscription with the greatest id."""
    v = (subs.filter(F.col("plate").isNotNull())
         .select(norm_upper("plate").alias("_plate"), "subscription_id",
                 norm_lower("vehicle_class").alias("vehicle_class"), "axles"))
    return latest_per_key(v, ["_plate"], ["subscription_id"], ["vehicle_class", "axles"]).drop("subscription_id")


def context_of(last: DataFrame, ledger: DataFrame, subs: DataFrame) -> DataFrame:
    summary = subscription_ledger_summary(ledger)
    veh = vehicles_by_plate(subs)
    out = (last.withColumn("_plate", norm_upper("plate"))
           .join(veh, on="_plate", how="left")
           .join(summary, on="subscription_id", how="left"))
    return out.select(
        "customer_id", "subscription_id", "vehicle_class", "axles",
        F.col("_last.balance").alias("current_balance"),
        F.col("_top.entry_id").alias("last_top_up_id"),
        F.col("_top.paid_by_card").alias("last_top_up_card"))


def usage_type() -> Column:
    return (F.when(_in("op_type", HIGHWAY_TYPES), "highway")
            .when(_in("op_type", PARKING_TYPES), "parking")
            .when(_in("op_type", MEMBERSHIP_TYPES), "membership"))


def profile_of(last: DataFrame, days: DataFrame, context: DataFrame, customers: DataFrame, subs: DataFrame,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usage type, debt state, days owing, age and demographics of the last transaction."""
    covered = F.coalesce(F.col("covered"), F.lit(False))
    debt = (F.when(covered, "no_loan")
            .when(F.col("current_balance") >= 0, "repaid")
            .otherwise("not_repaid"))
    owing = F.when(covered, F.lit(0)).otherwise(day_boundaries(F.col("occurred_at"), date_lit(as_of)))
    age = F.lit(as_date(as_of).year) - F.year("birth_date")
    cust = customers.select("customer_id", "birth_date", "sex_code", "marital_code", "state", "is_person")
    out = (last.join(days.drop("subscription_id"), on="customer_id", how="left")
           .join(context.drop("subscription_id"), on="customer_id", how="left")
           .join(cust, on="customer_id", how="left")
           .join(subs.select("subscription_id", "plan"), on="subscription_id", how="left"))
    return out.select(
        "customer_id", usage_type().alias("usage_type"), "covered", "days_in_credit",
        owing.cast("int").alias("days_owing"), debt.alias("debt_state"), "vehicle_class", "axles",
        "current_balance", age.cast("int").alias("age"), "sex_code", "marital_code", "state", "plan",
        "is_person")


# ---------------------------------------------------------------------------------------
# Borrowing history
# ---------------------------------------------------------------------------------------

def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def per_subscription_counts(ledger: DataFrame, since=HISTORY_START) -> DataFrame:
    """One pass over the ledger: loans and usage by type, balance and top-up sums."""
    loan = is_loan()
    return history(ledger, since).groupBy("subscription_id").agg(
        _count_if(loan).alias("loans"),
        _count_if(loan & _in("op_type", HIGHWAY_TYPES)).alias("loans_highway"),
        _count_if(loan & _in("op_type", PARKING_TYPES)).alias("loans_parking"),
        _count_if(loan & _in("op_type", MEMBERSHIP_TYPES)).alias("loans_membership"),
        _count_if(_in("op_type", HIGHWAY_TYPES)).alias("uses_highway"),
        _count_if(_in("op_type", PARKING_TYPES)).alias("uses_parking"),
        _count_if(_in("op_type", MEMBERSHIP_TYPES)).alias("uses_membership"),
        F.sum("balance_before").alias("_bal_sum"), F.count("balance_before").alias("_bal_n"),
        F.sum(F.when(F.col("op_type") == TOP_UP, F.col("amount"))).alias("_top_sum"),
        _count_if(F.col("op_type") == TOP_UP).alias("_top_n"))


COUNT_COLS = ["loans", "loans_highway", "loans_parking", "loans_membership",
              "uses_highway", "uses_parking", "uses_membership"]


def per_customer_counts(ledger: DataFrame, subs: DataFrame, since=HISTORY_START) -> DataFrame:
    per_sub = per_subscription_counts(ledger, since).join(owners(subs), on="subscription_id", how="inner")
    agg = per_sub.groupBy("customer_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNT_COLS],
        F.sum("_bal_sum").alias("_bal_sum"), F.sum("_bal_n").alias("_bal_n"),
        F.sum("_top_sum").alias("_top_sum"), F.sum("_top_n").alias("_top_n"))
    return (agg
            .withColumn("mean_balance", F.try_divide(F.col("_bal_sum").cast("double"), F.col("_bal_n").cast("double")))
            .withColumn("mean_top_up", F.try_divide(F.col("_top_sum").cast("double"), F.col("_top_n").cast("double"))))


def loans_of(counts: DataFrame) -> DataFrame:
    return (counts.filter(F.col("loans") > 0)
            .select("customer_id", "loans", "loans_highway", "loans_parking", "loans_membership"))


def usage_of(counts: DataFrame) -> DataFrame:
    return counts.select("customer_id", "uses_highway", "uses_parking", "uses_membership", "mean_balance",
                         "mean_top_up")


def payback_pairs(ledger: DataFrame, since=HISTORY_START, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Loan-payment pairs per subscription.

    Each loan is matched to the subscription's next payment (smallest greater entry id);
    per payment only the first matched loan is kept.  Days may be negative when a payment
    was posted before the usage it repaid.
    """
    events = (history(ledger, since).filter(is_loan() | is_payment())
              .select("subscription_id", "entry_id", "occurred_at", is_payment().alias("_pay")))
    matched = nearest_marker(events, ["subscription_id"], "entry_id", F.col("_pay"), ["occurred_at"],
                             direction="next", prefix="pay_", bucket_width=bucket_width)
    loans = matched.filter(~F.col("_pay") & F.col("pay_entry_id").isNotNull())
    per_payment = loans.groupBy("subscription_id", "pay_entry_id", "pay_occurred_at").agg(
        F.min(F.struct(F.col("entry_id").alias("loan_entry_id"),
                       F.col("occurred_at").alias("loan_occurred_at"))).alias("_loan"))
    return per_payment.select(
        "subscription_id", "pay_entry_id", F.col("_loan.loan_entry_id").alias("loan_entry_id"),
        day_boundaries(F.col("_loan.loan_occurred_at"), F.col("pay_occurred_at")).alias("days"))


def payback_of(ledger: DataFrame, subs: DataFrame, since=HISTORY_START, exact: bool = False,
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per customer: number of loan-payment pairs and the mean days, truncated toward zero
    (``exact=True`` also gives the unrounded mean)."""
    per_sub = payback_pairs(ledger, since, bucket_width).groupBy("subscription_id").agg(
        F.sum("days").cast("long").alias("_days"), F.count(F.lit(1)).alias("_n"))
    per_cust = (per_sub.join(owners(subs), on="subscription_id", how="inner")
                .groupBy("customer_id").agg(F.sum("_days").alias("_days"), F.sum("_n").cast("long").alias("payback_pairs")))
    out = per_cust.withColumn("mean_payback_days", F.expr("_days div payback_pairs").cast("long"))
    if exact:
        out = out.withColumn("mean_payback_exact", F.col("_days") / F.col("payback_pairs"))
    return out.drop("_days")


def history_of(counts: DataFrame, payback: DataFrame) -> DataFrame:
    """Usage customers, with loan counts and payback NULL (not 0) where they have none."""
    loans = loans_of(counts)
    return (usage_of(counts)
            .join(loans, on="customer_id", how="left")
            .join(payback.select("customer_id", "mean_payback_days"), on="customer_id", how="left")
            .select("customer_id", "loans", "loans_highway", "loans_parking", "loans_membership",
                    "uses_highway", "uses_parking", "uses_membership", "mean_balance", "mean_top_up",
                    "mean_payback_days"))


PROFILE_COLS = ["usage_type", "covered", "days_in_credit", "days_owing", "debt_state", "vehicle_class", "axles",
                "current_balance", "age", "sex_code", "marital_code", "state", "plan", "is_person"]
HISTORY_COLS = ["loans", "loans_highway", "loans_parking", "loans_membership", "uses_highway", "uses_parking",
                "uses_membership", "mean_balance", "mean_top_up", "mean_payback_days"]
FEATURE_COLS = ["customer_id"] + PROFILE_COLS + HISTORY_COLS


def features_of(profile: DataFrame, hist: DataFrame) -> DataFrame:
    return profile.join(hist, on="customer_id", how="inner").select(*FEATURE_COLS)


def build_profile(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    last = last_usage(t.ledger, t.subscriptions)
    return profile_of(last, credit_days(last, t.ledger), context_of(last, t.ledger, t.subscriptions),
                      t.customers, t.subscriptions, as_of)


def build_history(t: Tables) -> DataFrame:
    counts = materialize(per_customer_counts(t.ledger, t.subscriptions))
    return history_of(counts, payback_of(t.ledger, t.subscriptions))


def build_features(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return features_of(build_profile(t, as_of), build_history(t))


def latest_balances(ledger: DataFrame) -> DataFrame:
    """Per balance account: its latest entry by posting order and the balance after it."""
    latest = latest_per_key(ledger, ["balance_id"], ["entry_id"],
                            ["subscription_id", "occurred_at", "op_type", "amount", "balance_before"])
    return latest.select("balance_id", "subscription_id", "entry_id", "occurred_at", balance_after().alias("balance"))


def continuity_of(ledger: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per balance account: entries, and those whose prior balance is not what the entry just
    before them left behind.  The first entry is no break, nor is one where either balance is NULL."""
    entries = ledger.select("balance_id", "entry_id", "balance_before", balance_after().alias("after"))
    followed = nearest_marker(entries, ["balance_id"], "entry_id", F.lit(True), ["after"], direction="previous",
                              prefix="last_", bucket_width=bucket_width)
    difference = F.abs(F.col("balance_before") - F.col("last_after"))
    broken = difference > 0
    return followed.groupBy("balance_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(broken).alias("breaks"),
        F.min(F.when(broken, F.col("entry_id"))).alias("first_break"),
        F.coalesce(F.sum(difference), F.lit(0)).cast("decimal(28,2)").alias("gap"))


# ---------------------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------------------

def last_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest usage entry since 2019 and whether the balance covered it."""
    t = Tables(spark, root)
    return last_usage(t.ledger, t.subscriptions).select(
        "customer_id", "subscription_id", "entry_id", "occurred_at", "op_type", "amount", "balance_before",
        "covered")


def days_in_credit(spark: SparkSession, root: str) -> DataFrame:
    """Days the account had credit since it last stood at or below zero."""
    t = Tables(spark, root)
    return credit_days(last_usage(t.ledger, t.subscriptions), t.ledger)


def account_context(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle, current balance and latest top-up of each customer's last transaction."""
    t = Tables(spark, root)
    return context_of(last_usage(t.ledger, t.subscriptions), t.ledger, t.subscriptions)


def last_transaction_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usage type, debt state, days owing, age and demographics of the last transaction."""
    return build_profile(Tables(spark, root), as_of)


def loan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans per customer, in total and by usage type."""
    t = Tables(spark, root)
    return loans_of(per_customer_counts(t.ledger, t.subscriptions))


def payback_days(spark: SparkSession, root: str) -> DataFrame:
    """Mean days to repay a loan, matched to the next payment of the same subscription."""
    t = Tables(spark, root)
    return payback_of(t.ledger, t.subscriptions).select("customer_id", "payback_pairs", "mean_payback_days")


def payback_exact_mean(spark: SparkSession, root: str, late_days: int = LATE_PAYBACK_DAYS) -> DataFrame:
    """Mean payback days truncated toward zero beside the exact mean, and whether each
    crosses the late-repayment limit: customers whose flags differ are those the
    truncated mean labels on time although they repay a fraction of a day later."""
    t = Tables(spark, root)
    out = payback_of(t.ledger, t.subscriptions, exact=True)
    return out.select("customer_id", "payback_pairs", "mean_payback_days", "mean_payback_exact",
                      (F.col("mean_payback_days") > late_days).alias("late_truncated"),
                      (F.col("mean_payback_exact") > late_days).alias("late_exact"))


def usage_and_balance(spark: SparkSession, root: str) -> DataFrame:
    """Usage counts by type, mean prior balance and mean top-up per customer."""
    t = Tables(spark, root)
    return usage_of(per_customer_counts(t.ledger, t.subscriptions))


def financial_history(spark: SparkSession, root: str) -> DataFrame:
    """Loans, payback and usage in one borrowing history row per customer."""
    return build_history(Tables(spark, root))


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each balance account's latest ledger entry and the balance after it."""
    return latest_balances(Tables(spark, root).ledger)


def ledger_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with the number and size of gaps between their posted balances."""
    return continuity_of(Tables(spark, root).ledger)


def refresh_features(spark: SparkSession, root: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh the profile and history tables, then overwrite the feature table from them."""
    t = Tables(spark, root)
    write_table(build_profile(t, as_of), out_dir + "/last_transaction_profile")
    write_table(build_history(t), out_dir + "/financial_history")
    profile = spark.read.parquet(out_dir + "/last_transaction_profile")
    hist = spark.read.parquet(out_dir + "/financial_history")
    write_table(features_of(profile, hist), out_dir + "/customer_features")
    return spark.read.parquet(out_dir + "/customer_features")


def customer_feature_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-customer credit feature table, rebuilt and stored."""
    return refresh_features(spark, root, fresh_output_dir(spark, "customer_feature_refresh"), as_of)
