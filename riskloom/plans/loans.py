"""Loan applications, repayment outcomes and data splits derived from the ledger."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import credit
from riskloom.functions.cleaning import UNKNOWN
from riskloom.operators.ranking import nulls_last_struct
from riskloom.operators.split import stratified_split
from riskloom.plans.silver import CUSTOMER_MONTH_KEY

APPLICATION_COLUMNS = (
    "loan_id",
    "customer_id",
    "loan_start_date",
    "snapshot_date",
    "tenure",
    "loan_amt",
)
LABEL_DEFINITION = f"{policy.DEFAULT_DPD}dpd_{policy.LABEL_MOB}mob"

# Keep the earliest row per loan and month on book, breaking ties with Silver's deduplication order.
APPLICATION_ORDER = (
    "snapshot_date",
    "customer_id",
    "loan_start_date",
    "tenure",
    "loan_amt",
)
OUTCOME_ORDER = (*APPLICATION_ORDER, "due_amt", "paid_amt", "overdue_amt")


def compute_repayment_status(ledger: DataFrame) -> DataFrame:
    """Compute month on book, missed instalments and days past due for each ledger row."""
    snapshot_date = F.col("snapshot_date")
    installments_missed = F.col("installments_missed")
    return ledger.select(
        "loan_id",
        "customer_id",
        "snapshot_date",
        F.col("installment_num").alias("mob"),
        credit.installments_missed(F.col("overdue_amt"), F.col("due_amt")).alias(
            "installments_missed"
        ),
    ).withColumns(
        {
            "first_missed_date": credit.first_missed_date(
                snapshot_date, installments_missed
            ),
            "dpd": credit.days_past_due(snapshot_date, installments_missed),
        }
    )


def extract_milestones(ledger: DataFrame) -> DataFrame:
    """Extract application and label-month ledger rows as ``loan_id`` and an ``application`` or ``outcome`` struct."""
    mob = F.col("installment_num")
    return ledger.filter(mob.isin(0, policy.LABEL_MOB)).select(
        "loan_id",
        F.when(mob == 0, nulls_last_struct(APPLICATION_ORDER)).alias("application"),
        F.when(mob == policy.LABEL_MOB, nulls_last_struct(OUTCOME_ORDER)).alias(
            "outcome"
        ),
    )


def first_milestones(rows: DataFrame) -> DataFrame:
    """Keep each loan's earliest application and outcome, and derive ``label`` from the outcome.

    For incremental updates, pass the result back in together with newer :func:`extract_milestones` output.
    """
    installments_missed = credit.installments_missed(
        F.col("outcome.overdue_amt"), F.col("outcome.due_amt")
    )
    in_default = (
        credit.days_past_due(F.col("outcome.snapshot_date"), installments_missed)
        >= policy.DEFAULT_DPD
    )
    return (
        rows.groupBy("loan_id")
        .agg(
            F.min("application").alias("application"), F.min("outcome").alias("outcome")
        )
        .withColumn("label", in_default.cast("int"))
    )


def filter_date_range(
    rows: DataFrame, start: date | None = None, end: date | None = policy.MODELLING_END
) -> DataFrame:
    """Filter rows by snapshot date. Both bounds are inclusive and optional."""
    snapshot_date = F.col("snapshot_date")
    return rows.filter(
        snapshot_date.between(start or snapshot_date, end or snapshot_date)
    )


def build_loan_book(
    ledger: DataFrame,
    start: date | None = None,
    end: date | None = policy.MODELLING_END,
) -> DataFrame:
    """Return one row per application in the date range, with its label if the loan has matured.

    One aggregation selects both application and outcome, which avoids a self-join and tolerates duplicate ledger keys.
    """
    return build_loan_book_from_milestones(
        first_milestones(extract_milestones(ledger)), start, end
    )


def build_loan_book_from_milestones(
    milestones: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Build the same table as :func:`build_loan_book` from the output of :func:`first_milestones`."""
    loans = milestones.select(
        "loan_id",
        *[f"application.{name}" for name in APPLICATION_COLUMNS[1:]],
        "label",
        F.col("outcome.snapshot_date").alias("label_observation_date"),
        F.col("outcome.customer_id").alias("label_customer_id"),
    )
    return filter_date_range(loans, start, end)


def get_applications(
    ledger: DataFrame,
    start: date | None = None,
    end: date | None = policy.MODELLING_END,
) -> DataFrame:
    """Return one application record per loan in the date range."""
    return build_loan_book(
        ledger.filter(F.col("installment_num") == 0), start, end
    ).select(*APPLICATION_COLUMNS)


def labels(loan_book: DataFrame) -> DataFrame:
    """Build the label store from matured loans, with the application date as ``snapshot_date``."""
    return loan_book.filter(F.isnotnull("label")).select(
        "loan_id",
        F.col("label_customer_id").alias("customer_id"),
        "snapshot_date",
        "label_observation_date",
        "label",
        F.lit(LABEL_DEFINITION).alias("label_def"),
    )


def with_label(loans: DataFrame, label_store: DataFrame) -> DataFrame:
    """Add ``label`` to each loan, dropping unlabelled loans.

    Spark estimates a feature array at only a few bytes, so without the hint it would broadcast entire training
    matrices through the driver. Both sides grow with the loan book, so a sort-merge join is used.
    """
    return loans.join(label_store.select("loan_id", "label").hint("merge"), "loan_id")


def start_year() -> Column:
    """Return the loan's start year, falling back to its application year."""
    return F.year(F.coalesce("loan_start_date", "snapshot_date"))


def with_split(
    loan_book: DataFrame, development_year: int = policy.DEVELOPMENT_YEAR
) -> DataFrame:
    """Add ``data_split``. ``loan_book`` is read three times, so pass a stored or materialized DataFrame.

    Development-year loans are stratified by label, with unlabelled loans as a separate stratum.
    Later loans are assigned to the out-of-time split and earlier loans are dropped.
    """
    in_development_year = start_year() == development_year
    development_split = stratified_split(
        loan_book.filter(in_development_year),
        "loan_id",
        "label",
        (0, 1, None),
        policy.SPLIT_PERCENTS,
    )
    split = F.when(in_development_year, development_split).otherwise(policy.OUT_OF_TIME)
    return loan_book.filter(start_year() >= development_year).withColumn(
        "data_split", split
    )


def compute_class_balance(loans: DataFrame) -> DataFrame:
    """Compute the size, default rate and class weights of each split."""
    labelled_count = F.col("labelled_count")
    default_count = F.col("default_count")
    return (
        loans.groupBy("data_split")
        .agg(
            F.count("*").alias("loan_count"),
            F.count("label").alias("labelled_count"),
            F.count_if(F.col("label") == 1).alias("default_count"),
        )
        .withColumns(
            {
                "default_rate": F.try_divide(default_count, labelled_count),
                "imbalance_ratio": (labelled_count - default_count)
                / F.greatest(default_count, F.lit(1)),
                "weight_0": F.try_divide(
                    labelled_count, 2 * (labelled_count - default_count)
                ),
                "weight_1": F.try_divide(labelled_count, 2 * default_count),
            }
        )
    )


def compute_vintage_curves(
    ledger: DataFrame, end: date | None = policy.MODELLING_END
) -> DataFrame:
    """Count bad, ever-bad, first-time bad and cured loans by application date and month on book.

    A loan is bad while its days past due meet the default threshold. Months without a ledger row are not filled
    in. The ledger may contain duplicate keys and is read once, with no join.
    """
    installments_missed = credit.installments_missed(
        F.col("row.overdue_amt"), F.col("row.due_amt")
    )
    mob = F.col("mob")
    is_bad = F.col("bad")
    loan_window = Window.partitionBy("loan_id").orderBy("mob")
    loan_months = (
        ledger.filter(F.col("installment_num") >= 0)
        .groupBy("loan_id", F.col("installment_num").alias("mob"))
        .agg(F.min(nulls_last_struct(OUTCOME_ORDER)).alias("row"))
        .withColumn(
            "bad",
            credit.days_past_due(F.col("row.snapshot_date"), installments_missed)
            >= policy.DEFAULT_DPD,
        )
        .select(
            *("mob", "bad"),
            F.first(F.when(mob == 0, F.col("row.snapshot_date")))
            .over(loan_window)
            .alias("snapshot_date"),
            F.count_if(is_bad).over(loan_window).alias("bad_months"),
            F.lag(is_bad).over(loan_window).alias("was_bad"),
        )
    )
    counts = {
        "observed_count": F.count("*"),
        "bad_count": F.count_if(is_bad),
        "ever_bad_count": F.count_if(F.col("bad_months") > 0),
        "first_bad_count": F.count_if(is_bad & (F.col("bad_months") == 1)),
        "cured_count": F.count_if(~is_bad & F.col("was_bad")),
    }
    cohort_count = F.first("observed_count").over(
        Window.partitionBy("application_date").orderBy("mob")
    )
    return (
        filter_date_range(loan_months, end=end)
        .groupBy(F.col("snapshot_date").alias("application_date"), "mob")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select("application_date", "mob", cohort_count.alias("cohort_count"), *counts)
        .withColumn("bad_rate", F.col("bad_count") / F.col("observed_count"))
    )


def compute_default_rate_by_occupation(
    label_store: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Compute observed default rates by application month and occupation."""
    # Pre-aggregate by the join key to avoid skew from customers with many loans, such as brokers.
    customer_counts = label_store.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.count("*").alias("loans"), F.sum("label").alias("defaults")
    )
    return (
        customer_counts.join(attributes, list(CUSTOMER_MONTH_KEY), "left")
        .groupBy(
            "snapshot_date",
            F.coalesce("occupation", F.lit(UNKNOWN)).alias("occupation"),
        )
        .agg(
            F.sum("loans").alias("loan_count"), F.sum("defaults").alias("default_count")
        )
        .withColumn("default_rate", F.col("default_count") / F.col("loan_count"))
    )
