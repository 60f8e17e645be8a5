"""Ledger extraction jobs: paginated general-ledger printouts to typed entries and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.functions.dates import strip_ws
from floorline.functions.ledger import RECORD_START_PATTERN, entry_fields, is_record_start, parse_br_amount
from floorline.operators.ledger import (
    ENTRY_COLUMNS,
    assemble_records,
    clean_lines,
    drop_boilerplate,
    number_records,
    parse_records,
    records_from_lines,
)
from floorline.operators.running import with_running_sums
from floorline.session import run_folder
from floorline.sources.sinks import read_back, write_table
from floorline.sources.tables import read_table

# Company name that heads each printout page in the shipped printouts.
DEFAULT_COMPANY = "EXAMPLE CO"
# An amount with two decimals that stands alone.
MONEY_TOKEN = r"^-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+),[0-9]{2}$"


def boilerplate_filter(lines: DataFrame, company: str = DEFAULT_COMPANY) -> DataFrame:
    return drop_boilerplate(lines, company).select("source_file", "line_no", "line")


def record_assembly(lines: DataFrame, company: str = DEFAULT_COMPANY) -> DataFrame:
    return records_from_lines(lines, company)


FIELD_COLUMNS = [
    "source_file", "line_no", "status", "entry_date_raw", "entry_date", "description", "batch_ref", "origin",
    "establishment", "business_unit", "debit", "credit", "counter_account",
]


def field_parse(lines: DataFrame) -> DataFrame:
    """Each dated line parsed on its own; a line that does not parse is 'reject'."""
    dated = clean_lines(lines).where(is_record_start(F.col("line")))
    fields = entry_fields(F.col("line"))
    parsed = dated.select("source_file", "line_no", "line", *[c.alias(n) for n, c in fields.items()])
    return parsed.select(
        "source_file", "line_no",
        F.when(F.col("ok"), "ok").otherwise("reject").alias("status"),
        F.regexp_extract("line", RECORD_START_PATTERN, 0).alias("entry_date_raw"),
        *[c for c in FIELD_COLUMNS[4:]],
    )


def ledger_entries(lines: DataFrame, company: str = DEFAULT_COMPANY) -> tuple[DataFrame, DataFrame]:
    """``(entries, rejects)``: every record is in exactly one of them."""
    parsed = parse_records(records_from_lines(lines, company))
    entries = parsed.where(F.col("ok")).select(*ENTRY_COLUMNS)
    rejects = parsed.where(~F.col("ok")).select("source_file", "line_no", "record")
    return entries, rejects


def extract_ledger(spark: SparkSession, lines: DataFrame, out: str, company: str = DEFAULT_COMPANY) -> tuple[DataFrame, DataFrame]:
    """Write the entry and reject tables under ``out`` and return both read back.

    The parsed records are checkpointed to the shared work folder once, so the entry and
    reject writes do not each rebuild the records.
    """
    parsed = parse_records(records_from_lines(lines, company)).checkpoint()
    entries = parsed.where(F.col("ok")).select(*ENTRY_COLUMNS)
    rejects = parsed.where(~F.col("ok")).select("source_file", "line_no", "record")
    e_schema, r_schema = entries.schema, rejects.schema
    write_table(entries, f"{out}/entries")
    write_table(rejects, f"{out}/rejects")
    return read_back(spark, f"{out}/entries", e_schema), read_back(spark, f"{out}/rejects", r_schema)


def reject_recovery(rejects: DataFrame) -> DataFrame:
    """Why each rejected record did not parse, and the amounts it holds all the same.

    ``reason`` is the first that applies: no date in front, no two amounts side by side, no batch
    before them, else the codes between.
    """
    tokens = F.filter(F.split("record", r"\s+"), lambda t: t != "")
    money = F.transform("_tokens", lambda t: t.rlike(MONEY_TOKEN))
    pair = F.array_position(F.transform("_money", lambda m, i: m & F.coalesce(F.get("_money", i + 1), F.lit(False))), True).cast("int")
    amount = lambda i: F.when(F.col("_pair") > 0, parse_br_amount(F.get("_tokens", F.col("_pair") - 1 + i)))
    between = F.slice("_tokens", 2, F.greatest(F.col("_pair") - 2, F.lit(0)))
    reason = (
        F.when(~F.coalesce(F.get("_tokens", F.lit(0)).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.lit(False)), "date")
        .when(F.col("_pair") == 0, "amounts")
        .when(~F.exists(between, lambda t: t.rlike(r"^[0-9]+/[0-9]+/[0-9]+$")), "batch")
        .otherwise("codes")
    )
    found = rejects.withColumn("_tokens", tokens).withColumn("_money", money).withColumn("_pair", pair)
    return found.select("source_file", "line_no", reason.alias("reason"), amount(0).alias("debit"), amount(1).alias("credit"), "record")


def file_totals(lines: DataFrame, company: str = DEFAULT_COMPANY) -> DataFrame:
    """Per printout file: lines, records, entries, rejects and amount totals."""
    parsed = parse_records(records_from_lines(lines, company))
    per_file = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("ok").alias("entries"),
        F.count_if(~F.col("ok")).alias("rejects"),
        F.sum(F.when(F.col("ok"), F.col("debit"))).alias("_debit"),
        F.sum(F.when(F.col("ok"), F.col("credit"))).alias("_credit"),
    )
    line_counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    joined = line_counts.join(per_file, "source_file", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    return joined.select(
        "source_file", "lines",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
        F.coalesce(F.col("_debit").cast("decimal(28,2)"), zero).alias("debit_total"),
        F.coalesce(F.col("_credit").cast("decimal(28,2)"), zero).alias("credit_total"),
    )


def monthly_totals(entries: DataFrame) -> DataFrame:
    """Entries, debit and credit per entry month and origin."""
    return entries.groupBy(F.date_format("entry_date", "yyyy-MM").alias("entry_month"), "origin").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("debit").cast("decimal(28,2)").alias("debit_total"),
        F.sum("credit").cast("decimal(28,2)").alias("credit_total"),
    )


def account_balances(entries: DataFrame, blocks: int | None = None) -> DataFrame:
    """Each entry with its counter account's running debit, credit and balance so far.

    Text of continuation lines, which the entry's account column also carries, is no part of
    the account's name. Entries are taken in date order (undated entries first), then file and line. The
    balance is running debit minus running credit, missing amounts counting as zero. The
    running sums are two-level, so an account holding most entries is spread over many
    tasks.
    """
    account, more = F.col("counter_account"), F.col("continuation")
    own = F.when((more != "") & account.endswith(more), strip_ws(F.substr(account, F.lit(1), F.length(account) - F.length(more))))
    rows = entries.select(F.coalesce(own, account).alias("counter_account"), "entry_date", "source_file", "line_no", "debit", "credit")
    running = with_running_sums(
        rows, "counter_account", [F.asc_nulls_first("entry_date"), "source_file", "line_no"], ["debit", "credit"],
        blocks=blocks,
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return running.withColumn(
        "balance",
        (F.coalesce(F.col("running_debit"), zero) - F.coalesce(F.col("running_credit"), zero)).cast("decimal(28,2)"),
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_lines")


def run_ledger_boilerplate_filter(spark: SparkSession, root: str) -> DataFrame:
    return boilerplate_filter(_lines(spark, root))


def run_ledger_record_assembly(spark: SparkSession, root: str) -> DataFrame:
    return record_assembly(_lines(spark, root))


def run_ledger_field_parse(spark: SparkSession, root: str) -> DataFrame:
    return field_parse(_lines(spark, root))


def run_ledger_extraction(spark: SparkSession, root: str) -> DataFrame:
    entries, _ = extract_ledger(spark, _lines(spark, root), run_folder(spark, "ledger_extraction"))
    return entries


def run_ledger_reject_recovery(spark: SparkSession, root: str) -> DataFrame:
    return reject_recovery(ledger_entries(_lines(spark, root))[1])


def run_ledger_file_totals(spark: SparkSession, root: str) -> DataFrame:
    return file_totals(_lines(spark, root))


def run_ledger_account_balances(spark: SparkSession, root: str) -> DataFrame:
    entries, _ = ledger_entries(_lines(spark, root))
    return account_balances(entries)


def run_ledger_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    entries, _ = ledger_entries(_lines(spark, root))
    return monthly_totals(entries)


__all__ = [
    "assemble_records",
    "boilerplate_filter",
    "extract_ledger",
    "field_parse",
    "file_totals",
    "ledger_entries",
    "monthly_totals",
    "number_records",
    "record_assembly",
]
