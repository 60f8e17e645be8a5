"""Notice jobs: recipients, the outbox of ready-to-send notices, escalation and follow-up.

Nothing is mailed. The outbox is a table a mail client can send from; each row names its
report folder as the attachment.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.functions.dates import strip_ws
from floorline.functions.groups import client_slug, split_group_lenient
from floorline.functions.notices import cc_header, delivery_list, render_body, render_subject
from floorline.operators.attribution import group_as_of
from floorline.operators.observations import below_floor, dated_observations, latest_date
from floorline.operators.state import parsed_state
from floorline.plans.daily import _restricted_run
from floorline.session import run_folder
from floorline.sources.sinks import read_back, write_table
from floorline.sources.tables import read_table

DATE_PLACEHOLDER = "{date}"
CLIENT_PLACEHOLDER = "{client}"
# Default notice texts; callers pass their own templates with the same placeholders.
DEFAULT_SUBJECT = "Restricted listings report - {date}"
DEFAULT_BODY = (
    "<p>Dear {client},</p><p>Attached is the report of listings that offer products barred from "
    "online sale. Please have them removed.</p>"
)


def recipient_address_lists(recipients: DataFrame) -> DataFrame:
    """Copy header and full delivery list per recipient row with a non-empty address."""
    return recipients.where(F.col("recipient") != "").select(
        "recipient", "client_slug", cc_header("cc").alias("cc_header"),
        delivery_list("recipient", "cc").alias("delivery"),
    )


def _manifest_slugs(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("_slug", client_slug("client"))


def recipient_report_match(recipients: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per recipient row: how many of the day's reports belong to its client, and if it is skipped."""
    per_slug = _manifest_slugs(manifest).groupBy("_slug").agg(F.count(F.lit(1)).alias("_reports"))
    joined = recipients.join(per_slug, recipients["client_slug"] == per_slug["_slug"], "left")
    reports = F.coalesce(F.col("_reports"), F.lit(0)).cast("bigint")
    return joined.select("recipient", "client_slug", reports.alias("reports"), (reports == 0).alias("skipped"))


OUTBOX_COLUMNS = ["recipient", "report_key", "client", "cc", "delivery", "subject", "body", "status"]


def notification_outbox(recipients: DataFrame, manifest: DataFrame, run_date: dt.date,
                        subject_template: str = DEFAULT_SUBJECT, body_template: str = DEFAULT_BODY) -> DataFrame:
    """One notice per recipient and report of its client; recipients without a report are listed as skipped.

    ``status`` is 'ready', 'no_client' when the report's client is blank, or 'no_report'.
    The ``attachment`` column names the report folder.
    """
    reports = _manifest_slugs(manifest).select("_slug", "report_key", "client", F.col("path").alias("attachment"))
    rows = recipients.where(F.col("recipient") != "")
    joined = rows.join(reports, rows["client_slug"] == reports["_slug"], "left")
    status = (
        F.when(F.col("report_key").isNull(), "no_report")
        .when(strip_ws("client") == "", "no_client")
        .otherwise("ready")
    )
    return joined.select(
        "recipient", "report_key", "client",
        cc_header("cc").alias("cc"), delivery_list("recipient", "cc").alias("delivery"),
        render_subject(subject_template, DATE_PLACEHOLDER, F.lit(run_date)).alias("subject"),
        F.when(F.col("report_key").isNotNull(), render_body(body_template, CLIENT_PLACEHOLDER, F.col("client")))
        .alias("body"),
        status.alias("status"), "attachment",
    )


SECOND_NOTICE_DELAY_HOURS = 48


def notice_escalation(state: DataFrame, notice_log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Listings with an open streak due a first notice, or the second notice that suspends terms.

    A listing is due level 1 when no first notice was sent since its streak started; level 2
    when the earliest such first notice is at least 48 hours old and no second notice was
    sent. Repeated log rows and NULL levels do not count.
    """
    starts = (
        parsed_state(state).where(F.col("first_day").isNotNull())
        .groupBy("listing_id").agg(F.min("first_day").alias("_start"))
    )
    now = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")  # wall-clock time, whatever the session's zone
    log = notice_log.where(F.col("level").isin(1, 2)).select("listing_id", "level", "sent_at").distinct()
    counted = log.join(starts, "listing_id").where(
        (F.col("sent_at") >= F.col("_start").cast("timestamp_ntz")) & (F.col("sent_at") <= now)
    )
    sent = counted.groupBy("listing_id").agg(
        F.min(F.when(F.col("level") == 1, F.col("sent_at"))).alias("_first"),
        F.max(F.col("level") == 2).alias("_second"),
    )
    both = starts.join(sent, "listing_id", "left")
    deadline = now - F.expr(f"INTERVAL {SECOND_NOTICE_DELAY_HOURS} HOURS")
    level = (
        F.when(F.col("_first").isNull(), F.lit(1))
        .when((F.col("_first") <= deadline) & ~F.coalesce(F.col("_second"), F.lit(False)), F.lit(2))
    )
    due = both.withColumn("level", level.cast("int")).where(F.col("level").isNotNull())
    return due.select(
        "listing_id", "level", F.when(F.col("level") == 2, F.col("_first")).alias("first_notice_at")
    )


def noticed_observations(notice_log: DataFrame, obs: DataFrame) -> DataFrame:
    """Dated observations of listings that got a first notice; the rest of the history is dropped before any shuffle."""
    noticed = notice_log.where(F.col("level") == 1).select("listing_id").distinct()
    return dated_observations(obs.join(noticed, "listing_id", "left_semi"))


def notice_effectiveness(notice_log: DataFrame, obs: DataFrame) -> DataFrame:
    """Whether each first notice was followed by compliant prices within two days, and if it escalated.

    Each notice expands to its two check days, so the observations are matched by an
    equi-join on (listing, day) instead of a range condition.
    """
    firsts = notice_log.where(F.col("level") == 1).select("listing_id", "sent_at").distinct()
    check_days = firsts.select(
        "listing_id", "sent_at",
        F.explode(F.array(F.date_add(F.to_date("sent_at"), 1), F.date_add(F.to_date("sent_at"), 2))).alias("_day"),
    )
    rows = noticed_observations(notice_log, obs).select(
        F.col("listing_id").alias("_o_listing"), F.col("obs_date").alias("_o_day"), below_floor().alias("_under")
    )
    checked = check_days.join(
        rows, (check_days["listing_id"] == rows["_o_listing"]) & (check_days["_day"] == rows["_o_day"]), "left"
    ).groupBy("listing_id", "sent_at").agg(
        F.count("_o_listing").alias("checked"), F.max("_under").alias("_any_under")
    )
    seconds = notice_log.where(F.col("level") == 2).groupBy("listing_id").agg(F.max("sent_at").alias("_last_second"))
    joined = checked.join(seconds, "listing_id", "left")
    return joined.select(
        "listing_id", "sent_at", "checked",
        F.when(F.col("checked") > 0, ~F.col("_any_under")).alias("resolved"),
        F.coalesce(F.col("_last_second") > F.col("sent_at"), F.lit(False)).alias("escalated"),
    )


def notice_response_times(notice_log: DataFrame, obs: DataFrame) -> DataFrame:
    """For each first notice, the first later day the listing was seen with no row under its floor.

    ``complied_on`` is NULL, and so is ``days_to_comply``, while the listing has not been
    seen compliant after the notice's calendar day. Observations are first reduced to one
    row per (listing, day) saying whether any row was under the floor; compliant days and
    notices are then merged into one sequence per listing, and each notice takes the
    earliest compliant day after it from a forward-looking window. The window runs over a
    listing's days and notices, never over its raw rows, and no notice is paired with every
    day of its listing.
    """
    firsts = notice_log.where(F.col("level") == 1).select("listing_id", "sent_at").distinct()
    days = (
        noticed_observations(notice_log, obs)
        .groupBy("listing_id", "obs_date").agg(F.max(below_floor()).alias("_any_under"))
    )
    compliant = days.where(~F.col("_any_under")).select(
        "listing_id", F.col("obs_date").alias("_day"), F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
    )
    notices = firsts.select("listing_id", F.to_date("sent_at").alias("_day"), F.lit(1).alias("_kind"), "sent_at")
    # On the notice's own day the compliant row sorts first, so only later days are seen.
    later = Window.partitionBy("listing_id").orderBy("_day", "_kind").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    seq = compliant.unionByName(notices).withColumn(
        "complied_on", F.min(F.when(F.col("_kind") == 0, F.col("_day"))).over(later)
    )
    return seq.where(F.col("_kind") == 1).select(
        "listing_id", "sent_at", "complied_on",
        F.datediff("complied_on", "_day").cast("int").alias("days_to_comply"),
    )


def notice_attribution(notice_log: DataFrame, obs: DataFrame) -> DataFrame:
    """Each first notice with its listing's seller and that seller's group on the notice day.

    The seller is that of the listing's latest row dated on or before the notice's calendar
    day (equal dates going to the higher ``obs_id``; it may be NULL). Observations are first
    reduced to each listing's last seller per day; notices are merged into the listing's
    sequence of days and take the seller from a running window. The group then comes from
    the seller's as-of attribution on the same day.
    """
    firsts = notice_log.where(F.col("level") == 1).select("listing_id", "sent_at").distinct().withColumn(
        "day", F.to_date("sent_at")
    )
    noticed = noticed_observations(notice_log, obs)
    per_day = (
        noticed
        .groupBy("listing_id", "obs_date", "seller").agg(F.max("obs_id").alias("_max_id"))
        .groupBy("listing_id", "obs_date").agg(F.max(F.struct("_max_id", "seller")).alias("_last"))
    )
    # The seller sits inside a struct so that a row with a NULL seller still counts as known.
    known = per_day.select(
        "listing_id", F.col("obs_date").alias("_day"), F.struct(F.col("_last.seller").alias("s")).alias("_known"),
        F.lit(0).alias("_kind"),
    )
    asks = firsts.select("listing_id", F.col("day").alias("_day")).distinct().select(
        "listing_id", "_day", F.lit(None).cast("struct<s:string>").alias("_known"), F.lit(1).alias("_kind")
    )
    upto = Window.partitionBy("listing_id").orderBy("_day", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    answered = known.unionByName(asks).withColumn("_seller", F.last("_known", ignorenulls=True).over(upto))
    sellers = answered.where(F.col("_kind") == 1).select(
        F.col("listing_id").alias("_a_listing"), F.col("_day").alias("_a_day"), F.col("_seller.s").alias("seller")
    )
    same = (firsts["listing_id"] == sellers["_a_listing"]) & (firsts["day"] == sellers["_a_day"])
    with_seller = firsts.join(sellers, same, "left").drop("_a_listing", "_a_day")
    sellers = noticed.select("seller").distinct()
    return group_as_of(with_seller, dated_observations(obs.join(sellers, "seller", "left_semi")))


def representative_response_rates(notice_log: DataFrame, obs: DataFrame) -> DataFrame:
    """Per representative and month: first notices and how many were resolved within two days.

    A notice belongs to the representative of its seller's group on the notice day (the
    text after the group's first hyphen; NULL without one or without a group). Its outcome
    is that of ``notice_effectiveness``: resolved, unresolved, or unchecked when the listing
    was not observed on either of the two days after. ``resolved_share`` counts checked
    notices only and is NULL when none was checked.
    """
    _, rep = split_group_lenient("filled_group")
    outcome = notice_effectiveness(notice_log, obs).select("listing_id", "sent_at", "resolved")
    joined = notice_attribution(notice_log, obs).join(outcome, ["listing_id", "sent_at"], "left")
    counts = joined.groupBy(rep.alias("representative"), F.date_format("sent_at", "yyyy-MM").alias("notice_month")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_if(F.col("resolved")).alias("resolved"),
        F.count_if(~F.col("resolved")).alias("unresolved"),
        F.count_if(F.col("resolved").isNull()).alias("unchecked"),
    )
    checked = F.col("resolved") + F.col("unresolved")
    return counts.withColumn(
        "resolved_share", F.when(checked > 0, F.col("resolved").cast("double") / checked)
    )


RELAPSE_WINDOW_DAYS = 7


def repeat_offenders(notice_log: DataFrame, obs: DataFrame, window_days: int = RELAPSE_WINDOW_DAYS) -> DataFrame:
    """Per seller: first notices, how many were followed by compliance, and how many relapsed.

    A notice is complied with on ``complied_on`` of ``notice_response_times``; it relapsed
    when the listing is next seen with a row under its floor no more than ``window_days``
    days after that. The seller is the one the notice is attributed to on its day (NULL
    when the listing had no earlier row). The next day under the floor is found like the
    compliance day: under-floor days and compliance days are merged per listing and a
    forward-looking window takes the earliest under-floor day after each compliance.
    """
    responses = notice_response_times(notice_log, obs)
    days = (
        noticed_observations(notice_log, obs)
        .groupBy("listing_id", "obs_date").agg(F.max(below_floor()).alias("_any_under"))
    )
    under = days.where(F.col("_any_under")).select(
        "listing_id", F.col("obs_date").alias("_day"), F.lit(1).alias("_kind")
    )
    marks = responses.where(F.col("complied_on").isNotNull()).select(
        "listing_id", F.col("complied_on").alias("_day"), F.lit(0).alias("_kind")
    ).distinct()
    # A compliance day has no row under the floor, so an under-floor row never shares its day.
    later = Window.partitionBy("listing_id").orderBy("_day", "_kind").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    nxt = marks.unionByName(under).withColumn(
        "_next_under", F.min(F.when(F.col("_kind") == 1, F.col("_day"))).over(later)
    ).where(F.col("_kind") == 0).select(
        F.col("listing_id").alias("_n_listing"), F.col("_day").alias("_n_day"), "_next_under"
    )
    same = (responses["listing_id"] == nxt["_n_listing"]) & (responses["complied_on"] == nxt["_n_day"])
    outcomes = responses.join(nxt, same, "left").select(
        "listing_id", "sent_at", "complied_on",
        (F.datediff("_next_under", "complied_on") <= window_days).alias("_relapsed"),
    )
    sellers = notice_attribution(notice_log, obs).select("listing_id", "sent_at", "seller")
    joined = outcomes.join(sellers, ["listing_id", "sent_at"], "left")
    return joined.groupBy("seller").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count("complied_on").alias("complied"),
        F.count_if(F.coalesce(F.col("_relapsed"), F.lit(False))).alias("relapsed"),
    )


def suspended_clients(states: list[DataFrame], notice_log: DataFrame, recipients: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Addresses that got a second notice for a listing still in breach, with their clients and since when."""
    starts = reduce(DataFrame.unionByName, [parsed_state(s).select("listing_id", "first_day") for s in states])
    starts = starts.where(F.col("first_day").isNotNull()).groupBy("listing_id").agg(F.min("first_day").alias("_start"))
    now = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    counted = notice_log.where(F.col("level") == 2).join(starts, "listing_id").where(
        (F.col("sent_at") >= F.col("_start").cast("timestamp_ntz")) & (F.col("sent_at") <= now)
    )
    suspended = (
        counted.groupBy("recipient", "listing_id").agg(F.min("sent_at").alias("_first"))
        .groupBy("recipient").agg(F.min("_first").alias("suspended_since"), F.count("*").alias("listings"))
    )
    slugs = recipients.groupBy("recipient").agg(F.sort_array(F.collect_set("client_slug")).alias("_slugs"))
    return suspended.join(slugs, "recipient", "left").select(
        "recipient", F.coalesce("_slugs", F.array().cast("array<string>")).alias("client_slugs"), "suspended_since", "listings"
    )


def reposts_after_notice(notice_log: DataFrame, obs: DataFrame) -> DataFrame:
    """Noticed listings that vanished and came back as new listings of the same seller and product.

    Listings and notices are merged into one sequence per seller and product, latest day first, so
    each notice meets all later listings in a running count instead of being paired with them.
    """
    dated = dated_observations(obs.where(F.col("listing_id").isNotNull() & F.col("seller").isNotNull()))
    listings = (
        dated.groupBy("listing_id", "obs_date", "seller", "product_code").agg(F.max("obs_id").alias("_id"), F.max(below_floor()).alias("_under"))
        .groupBy("listing_id").agg(
            F.min("obs_date").alias("_first"), F.max(F.struct("obs_date", "_id", "seller", "product_code")).alias("_last"), F.max("_under").alias("_under")
        )
        .select("listing_id", "_first", F.col("_last.obs_date").alias("last_day"), "_last.seller", "_last.product_code", "_under")
    )
    notices = notice_log.where(F.col("level") == 1).groupBy("listing_id").agg(F.to_date(F.min("sent_at")).alias("notice_day"))
    asked = listings.join(notices, "listing_id").withColumn("_day", F.greatest("notice_day", "last_day"))
    offers = listings.select("seller", "product_code", F.col("_first").alias("_day"), F.struct("_first", "listing_id", "_under").alias("_offer"))
    later = Window.partitionBy("seller", "product_code").orderBy(F.col("_day").desc(), F.col("_offer").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = offers.unionByName(asked, allowMissingColumns=True).withColumn("reposts", F.count("_offer").over(later)).withColumn("_next", F.min("_offer").over(later))
    return merged.where(F.col("_offer").isNull() & (F.col("reposts") > 0)).select(
        "listing_id", "notice_day", "last_day", "seller", "product_code", "reposts",
        F.col("_next.listing_id").alias("next_listing_id"), F.col("_next._first").alias("next_day"), F.col("_next._under").alias("next_under_floor"),
    )


def end_of_latest_day(obs: DataFrame) -> dt.datetime:
    """Midnight after the latest observed day: the default moment notices are judged at."""
    last = latest_date(dated_observations(obs))
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time())


def run_suspended_clients(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Suspensions at ``run_ts`` (default: end of the latest observed day)."""
    moment = run_ts or end_of_latest_day(read_table(spark, root, "observations"))
    states = [read_table(spark, root, name) for name in ("violation_state", "restricted_state")]
    return suspended_clients(states, read_table(spark, root, "notice_log"), read_table(spark, root, "recipients"), moment)


def run_reposts_after_notice(spark: SparkSession, root: str) -> DataFrame:
    return reposts_after_notice(read_table(spark, root, "notice_log"), read_table(spark, root, "observations"))


def run_notice_response_times(spark: SparkSession, root: str) -> DataFrame:
    return notice_response_times(read_table(spark, root, "notice_log"), read_table(spark, root, "observations"))


def run_representative_response_rates(spark: SparkSession, root: str) -> DataFrame:
    return representative_response_rates(read_table(spark, root, "notice_log"), read_table(spark, root, "observations"))


def run_repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    return repeat_offenders(read_table(spark, root, "notice_log"), read_table(spark, root, "observations"))


def run_recipient_address_lists(spark: SparkSession, root: str) -> DataFrame:
    return recipient_address_lists(read_table(spark, root, "recipients"))


def run_recipient_report_match(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    (_, manifest), _ = _restricted_run(spark, root, run_date)
    return recipient_report_match(read_table(spark, root, "recipients"), manifest)


def run_notification_outbox(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Write the outbox for the day's restricted reports and return it read back."""
    (_, manifest), day = _restricted_run(spark, root, run_date)
    outbox = notification_outbox(read_table(spark, root, "recipients"), manifest, day)
    path = f"{run_folder(spark, 'notification_outbox')}/outbox"
    schema = outbox.schema
    write_table(outbox, path)
    return read_back(spark, path, schema, OUTBOX_COLUMNS)


def run_notice_escalation(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the notices due at ``run_ts`` (default: end of the latest observed day) and return them."""
    moment = run_ts or end_of_latest_day(read_table(spark, root, "observations"))
    due = notice_escalation(read_table(spark, root, "violation_state"), read_table(spark, root, "notice_log"), moment)
    path = f"{run_folder(spark, 'notice_escalation')}/due"
    schema = due.schema
    write_table(due, path)
    return read_back(spark, path, schema)


def run_notice_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return notice_effectiveness(read_table(spark, root, "notice_log"), read_table(spark, root, "observations"))
