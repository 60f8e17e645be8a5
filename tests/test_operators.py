"""Operators on small hand-built rows, odd rows included, against brute-force Python versions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import itertools
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from floorline.operators.attribution import with_filled_group
from floorline.operators.islands import all_with_island, with_island
from floorline.operators.observations import dated_observations, with_irregular
from floorline.operators.state import report_day
from floorline.plans.analytics import approx_listings_per_client, price_gap_quantiles
from floorline.plans.groups import seller_group_history
from floorline.plans.loading import ingest_snapshots, read_history
from floorline.sources.schemas import OBSERVATIONS
from floorline.sources.tables import read_table

_ids = itertools.count(1)


def obs_row(listing="L1", day="01/03/2024", price="10.00", floor="12.00", diff="auto", seller="s1",
            group=None, product="Widget", code="P1", obs_id=None):
    """One observation row in the raw table layout; ``diff`` defaults to price minus floor."""
    p = None if price is None else Decimal(price)
    f = None if floor is None else Decimal(floor)
    d = (p - f if p is not None and f is not None else None) if diff == "auto" else (
        None if diff is None else Decimal(diff)
    )
    return (obs_id if obs_id is not None else next(_ids), listing, day, code, product, p, f, d,
            f"https://example.test/{listing}", seller, group, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS)


def test_same_day_compliant_row_moves_the_days_violations_to_the_next_island(spark):
    rows = [
        obs_row(day="01/03/2024", price="9.00", obs_id=1),
        obs_row(day="02/03/2024", price="9.00", obs_id=2),
        obs_row(day="02/03/2024", price="13.00", obs_id=3),
        obs_row(day="04/03/2024", price="9.00", obs_id=4),
        # A NULL floor counts as compliant and ends the streak.
        obs_row(day="05/03/2024", price="9.00", floor=None, obs_id=5),
        obs_row(day="06/03/2024", price="9.00", obs_id=6),
        # NULL listing ids form one listing of their own.
        obs_row(listing=None, day="01/03/2024", price="9.00", obs_id=7),
        obs_row(listing=None, day="03/03/2024", price="15.00", obs_id=8),
        obs_row(listing=None, day="04/03/2024", price="9.00", obs_id=9),
    ]
    flagged = with_irregular(dated_observations(frame(spark, rows)))
    got = {r["obs_id"]: r["island"] for r in all_with_island(flagged).collect()}
    assert got == {r["obs_id"]: r["island"] for r in with_island(flagged, flagged).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 0, 8: 1, 9: 1}


def test_as_of_group_takes_the_sellers_latest_known_group_on_or_before_the_day(spark):
    rows = [
        obs_row(listing="A", day="01/03/2024", seller="s1", group="Acme-Ana", obs_id=10),
        obs_row(listing="B", day="02/03/2024", seller="s1", group=None, obs_id=11),
        # Same-day tie: the higher obs_id wins, for every row of that day.
        obs_row(listing="C", day="03/03/2024", seller="s1", group="Beta-Bo", obs_id=13),
        obs_row(listing="D", day="03/03/2024", seller="s1", group="Gamma-Gil", obs_id=12),
        obs_row(listing="E", day="28/02/2024", seller="s1", group=None, obs_id=14),
        obs_row(listing="F", day="03/03/2024", seller=None, group="Acme-Ana", obs_id=15),
        obs_row(listing="G", day="03/03/2024", seller="s2", group=None, obs_id=16),
    ]
    dated = dated_observations(frame(spark, rows))
    got = {r["obs_id"]: r["filled_group"] for r in with_filled_group(dated).collect()}
    assert got == {10: "Acme-Ana", 11: "Acme-Ana", 12: "Beta-Bo", 13: "Beta-Bo", 14: None, 15: None, 16: None}


def brute_force_group_runs(rows):
    """Runs of equal group per seller in (date, obs_id) order, from plain Python."""
    kept = []
    for r in rows:
        obs_id, day, seller, group = r[0], r[2], r[9], r[10]
        if seller is None or group is None:
            continue
        try:
            d = dt.datetime.strptime(day, "%d/%m/%Y").date()
        except (TypeError, ValueError):
            continue
        kept.append((seller, d, obs_id, group))
    kept.sort()
    runs = []
    for seller, items in itertools.groupby(kept, key=lambda x: x[0]):
        current = []
        for _, d, _, group in items:
            if current and current[-1][1] == group:
                current[-1][2] += 1
            else:
                current.append([d, group, 1])
        for i, (d, group, n) in enumerate(current):
            valid_to = current[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(current) else None
            runs.append((seller, group, d, valid_to, n))
    return sorted(runs, key=repr)


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_group_history_runs_survive_a_hot_seller_day_split_over_many_blocks(spark, blocks):
    rnd = random.Random(7)
    rows = []
    # One seller holds most rows, nearly all on one day, so range blocks cut through that day.
    for _ in range(400):
        day = rnd.choice(["01/03/2024"] * 8 + ["02/03/2024", "04/03/2024"])
        group = rnd.choice(["Acme-Ana", "Acme-Ana", "Acme-Ana", "Beta-Bo", None])
        rows.append(obs_row(day=day, seller="hot", group=group, obs_id=rnd.randrange(1, 10**12)))
    rows += [
        obs_row(day="01/03/2024", seller="cold", group="Acme-Ana", obs_id=5),
        obs_row(day="31/02/2024", seller="cold", group="Beta-Bo", obs_id=6),
        obs_row(day="05/03/2024", seller="cold", group="Acme-Ana", obs_id=7),
        obs_row(day="05/03/2024", seller=None, group="Beta-Bo", obs_id=8),
    ]
    got = seller_group_history(frame(spark, rows), blocks=blocks).collect()
    got = sorted(((r["seller"], r["group_name"], r["valid_from"], r["valid_to"], r["row_count"]) for r in got), key=repr)
    assert got == brute_force_group_runs(rows)


def gap_rows():
    rnd = random.Random(11)
    rows = []
    for code, n in [("P1", 500), ("P2", 37), ("P3", 1)]:
        for _ in range(n):
            floor = Decimal(rnd.randrange(500, 5000)) / 100
            price = (floor * Decimal(rnd.uniform(0.05, 0.99))).quantize(Decimal("0.01"))
            rows.append(obs_row(code=code, price=str(price), floor=str(floor), day=rnd.choice(["01/03/2024", "bad"])))
    rows += [
        obs_row(code="P1", price="5.00", floor="5.00"),
        obs_row(code="P1", price=None, floor="5.00"),
        obs_row(code="P4", price="-1.00", floor="0.00"),
        obs_row(code=None, price="1.00", floor="4.00"),
        obs_row(code=None, price="3.00", floor="4.00"),
    ]
    return rows


def test_price_gap_quantiles_are_within_one_percent_of_rank(spark):
    rows = gap_rows()
    got = {r["product_code"]: r for r in price_gap_quantiles(frame(spark, rows)).collect()}
    gaps = {}
    for r in rows:
        price, floor = r[5], r[6]
        if price is not None and floor is not None and price < floor and floor > 0:
            gaps.setdefault(r[3], []).append(float((floor - price) / floor))
    assert set(got) == set(gaps)
    for code, values in gaps.items():
        values.sort()
        n = len(values)
        assert got[code]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            v = got[code][col]
            lo = sum(1 for x in values if x < v - 1e-12)
            hi = sum(1 for x in values if x <= v + 1e-12)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (code, col, v)


def check_distinct_estimates(estimates, exact):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_listings_per_client_on_built_rows(spark):
    rows = []
    for i in range(20000):
        rows.append(obs_row(listing=f"L{i}", group="Big-Ana", price="1.00", floor="2.00",
                            day=f"{1 + i % 28:02d}/03/2024"))
    rows += [
        obs_row(listing="x", group="Small-Bo", price="1.00", floor="2.00", day="01/04/2024"),
        obs_row(listing="x", group="Small-Bo", price="1.00", floor="2.00", day="2024-04-02"),
        obs_row(listing="y", group="NoHyphen", price="1.00", floor="2.00", day="01/04/2024"),
        obs_row(listing="z", group="NoHyphen", price="3.00", floor="2.00", day="01/04/2024"),
        obs_row(listing=None, group="Small-Bo", price="1.00", floor="2.00", day="01/04/2024"),
        obs_row(listing="w", group="Small-Bo", price="1.00", floor="2.00", day="not a date"),
    ]
    got = {(r["client"], r["obs_month"]): r["listings"] for r in approx_listings_per_client(frame(spark, rows)).collect()}
    check_distinct_estimates(got, {("Big", "2024-03"): 20000, ("Small", "2024-04"): 1, ("NoHyphen", "2024-04"): 1})


def test_approx_listings_per_client_on_the_tables(spark, data_dir):
    from pyspark.sql import functions as F

    from floorline.functions.groups import split_group_lenient
    from floorline.operators.observations import below_floor

    obs = read_table(spark, os.path.join(data_dir, "sf0.01"), "observations")
    got = {(r["client"], r["obs_month"]): r["listings"] for r in approx_listings_per_client(obs).collect()}
    client, _ = split_group_lenient("group_name")
    exact_rows = (
        dated_observations(obs)
        .where(F.col("listing_id").isNotNull() & F.col("group_name").isNotNull() & below_floor())
        .groupBy(client.alias("client"), F.date_format("obs_date", "yyyy-MM").alias("m"))
        .agg(F.countDistinct("listing_id").alias("n"))
        .collect()
    )
    check_distinct_estimates(got, {(r["client"], r["m"]): r["n"] for r in exact_rows})


def test_one_day_on_the_partitioned_history_reads_one_partition(spark, tmp_path):
    rows = [obs_row(listing=f"L{i}", day=day) for i, day in enumerate(
        ["01/03/2024", "2/3/2024", " 02/03/2024", "2024-03-02", "03/03/2024", "31/02/2024", None] * 3
    )]
    raw = frame(spark, rows)
    history = str(tmp_path / "history")
    ingest_snapshots(spark, raw, history)
    day = dt.date(2024, 3, 2)
    one_day = report_day(dated_observations(read_history(spark, history)), day)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one_day.explain()
    scan = next(line for line in plan.getvalue().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(obs_date" in scan and "= 2024-03-02" in scan
    from_raw = report_day(dated_observations(raw), day)
    assert sorted(r["obs_id"] for r in one_day.collect()) == sorted(r["obs_id"] for r in from_raw.collect())
    assert one_day.count() == 9


@pytest.mark.parametrize("blocks", [1, 5, 30])
def test_line_numbers_run_on_across_blocks_of_a_large_section(spark, blocks):
    from floorline.operators.sections import with_line_numbers

    rnd = random.Random(3)
    rows = []
    for i in range(300):
        section = 1 if i < 250 else rnd.choice([2, 3])
        rows.append((section, rnd.choice(["Widget", "Gadget", None]), rnd.choice(["s1", "s2", None]), i))
    df = spark.createDataFrame(rows, "section_no int, product string, seller string, obs_id long")
    got = {r["obs_id"]: r["line_no"] for r in with_line_numbers(df, "section_no", ["product", "seller", "obs_id"], blocks).collect()}

    def key(r):
        # Ascending with NULLs first, as Spark orders them.
        return tuple((v is not None, v) for v in (r[1], r[2], r[3]))

    want = {}
    for section in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == section), key=key), start=1):
            want[r[3]] = n
    assert got == want


def test_client_is_read_back_from_its_banner_label(spark):
    from floorline.functions.notices import client_from_label

    labels = ["Cliente: Loja Mix", "Cliente:\tÁudio Express/ME ", "Cliente: A Cliente: B", "Cliente:", "Loja Mix", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in df.select(client_from_label("label")).collect()]
    assert got == ["Loja Mix", "Áudio Express/ME", "B", "", None, None]


def test_response_time_counts_only_compliant_days_after_the_notice_day(spark):
    from floorline.plans.notices import notice_response_times
    from floorline.sources.schemas import NOTICE_LOG

    rows = [
        obs_row(listing="A", day="01/03/2024", price="13.00", obs_id=1),
        obs_row(listing="A", day="02/03/2024", price="9.00", obs_id=2),
        obs_row(listing="A", day="02/03/2024", price="13.00", obs_id=3),
        obs_row(listing="A", day="04/03/2024", price="13.00", obs_id=4),
        obs_row(listing="A", day="07/03/2024", price=None, obs_id=5),
        obs_row(listing="B", day="01/03/2024", price="9.00", obs_id=6),
    ]
    at = dt.datetime
    # Made-up notice log: addresses are placeholders for the test.
    log = [
        ("A", 1, at(2024, 3, 1, 9, 0), "ops@example.test"),
        ("A", 1, at(2024, 3, 1, 9, 0), "ops@example.test"),
        ("A", 1, at(2024, 3, 4, 18, 0), "ops@example.test"),
        ("A", 2, at(2024, 3, 3, 9, 0), "ops@example.test"),
        ("B", 1, at(2024, 3, 1, 9, 0), "ops@example.test"),
        ("Z", 1, at(2024, 3, 1, 9, 0), "ops@example.test"),
    ]
    got = notice_response_times(spark.createDataFrame(log, NOTICE_LOG), frame(spark, rows)).collect()
    got = {(r["listing_id"], r["sent_at"]): (r["complied_on"], r["days_to_comply"]) for r in got}
    assert got == {
        # Day 2 mixes a row under the floor with a compliant one, so day 4 is the first clean day.
        ("A", at(2024, 3, 1, 9, 0)): (dt.date(2024, 3, 4), 3),
        # The notice's own day does not count; a NULL price is compliant.
        ("A", at(2024, 3, 4, 18, 0)): (dt.date(2024, 3, 7), 3),
        ("B", at(2024, 3, 1, 9, 0)): (None, None),
        ("Z", at(2024, 3, 1, 9, 0)): (None, None),
    }


def union_find_components(pairs):
    """(left, smallest left in its component) by union-find in plain Python."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(("L", a))] = find(("R", b))
    members = {}
    for a, _ in pairs:
        members.setdefault(find(("L", a)), set()).add(a)
    return {a: min(group) for group in members.values() for a in group}


def test_components_of_a_long_chain_and_a_hub_match_union_find(spark):
    from floorline.operators.components import bipartite_components

    # A chain s000 - c000 - s001 - c001 - ... is the worst case for label propagation.
    pairs = [(f"s{i:03d}", f"c{i:03d}") for i in range(120)] + [(f"s{i + 1:03d}", f"c{i:03d}") for i in range(119)]
    # A hub client shared by many sellers, a repeated pair, and a seller named like a client.
    pairs += [(f"h{i:03d}", "hub") for i in range(50)] + [("h000", "hub"), ("c000", "lonely")]
    df = spark.createDataFrame(pairs, "seller string, client string")
    got = {r["seller"]: r["component"] for r in bipartite_components(df, "seller", "client").collect()}
    assert got == union_find_components(pairs)


def test_slugs_strip_unicode_white_space_so_padded_names_share_a_slug(spark):
    from floorline.functions.groups import client_slug

    names = ["Eletro Sul ME", "Eletro Sul ME\u00a0", "\tEletro Sul ME\u2009", "Estação Paulista/ME\u3000", "\u00a0", None]
    df = spark.createDataFrame([(x,) for x in names], "client string")
    got = [r[0] for r in df.select(client_slug("client")).collect()]
    assert got == ["Eletro_Sul_ME", "Eletro_Sul_ME", "Eletro_Sul_ME", "Estação_Paulista_ME", "", None]


def test_group_as_of_answers_days_without_rows_and_repeated_requests(spark):
    from floorline.operators.attribution import group_as_of

    rows = [
        obs_row(day="01/03/2024", seller="s1", group="Acme-Ana", obs_id=1),
        obs_row(day="03/03/2024", seller="s1", group="Beta-Bo", obs_id=3),
        obs_row(day="03/03/2024", seller="s1", group="Gamma-Gil", obs_id=2),
        obs_row(day="05/03/2024", seller="s1", group=None, obs_id=4),
        obs_row(day="02/03/2024", seller="s2", group="Delta-Di", obs_id=5),
    ]
    day = dt.date
    requests = spark.createDataFrame(
        [(1, "s1", day(2024, 2, 28)), (2, "s1", day(2024, 3, 2)), (3, "s1", day(2024, 3, 3)),
         (4, "s1", day(2024, 3, 9)), (5, "s1", day(2024, 3, 9)), (6, None, day(2024, 3, 3)),
         (7, "s3", day(2024, 3, 3)), (8, "s2", day(2024, 3, 1))],
        "req int, seller string, day date",
    )
    got = {r["req"]: r["filled_group"] for r in group_as_of(requests, dated_observations(frame(spark, rows))).collect()}
    assert got == {1: None, 2: "Acme-Ana", 3: "Beta-Bo", 4: "Beta-Bo", 5: "Beta-Bo", 6: None, 7: None, 8: None}


def python_day_first(text):
    """Day-first, else ISO, after stripping Unicode white space; None when no such day."""
    import re

    from floorline.functions.dates import WHITE_SPACE

    if text is None:
        return None
    t = text.strip(WHITE_SPACE)
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    iso = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
    try:
        if m:
            return dt.date(int(m[3]), int(m[2]), int(m[1]))
        if iso:
            return dt.date(int(iso[1]), int(iso[2]), int(iso[3]))
    except ValueError:
        return None
    return None


def test_day_first_parse_matches_python_on_generated_texts(spark):
    from floorline.functions.dates import parse_day_first

    rnd = random.Random(5)
    pads = ["", " ", "\t", "\u00a0", "\u3000", "\u2009", "\n", "\x1c"]
    texts = [None, "", "  ", "29/02/2023", "29/02/2024", "31/04/2024", "00/01/2024", "1/1/2024", "2024-02-30",
             "2024-2-3", "01/03/20245", "01-03-2024", "+1/03/2024", "01/03/2024x", "0001-01-01", "31/12/9999"]
    for _ in range(400):
        d, m, y = rnd.randint(0, 32), rnd.randint(0, 13), rnd.choice([1999, 2000, 2023, 2024, 2100, 2025])
        day = f"{d:02d}" if rnd.random() < 0.5 else str(d)
        month = f"{m:02d}" if rnd.random() < 0.5 else str(m)
        core = rnd.choice([f"{day}/{month}/{y}", f"{y}-{m:02d}-{d:02d}", f"{day}.{month}.{y}"])
        texts.append(rnd.choice(pads) + core + rnd.choice(pads))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [python_day_first(t) for t in texts]


def test_relapse_counts_up_to_the_window_and_not_after(spark):
    from floorline.plans.notices import repeat_offenders
    from floorline.sources.schemas import NOTICE_LOG

    rows = [
        # Seller s1: complies on the 2nd, under the floor again on the 9th (7 days later).
        obs_row(listing="A", day="01/03/2024", price="9.00", seller="s1"),
        obs_row(listing="A", day="02/03/2024", price="13.00", seller="s1"),
        obs_row(listing="A", day="09/03/2024", price="9.00", seller="s1"),
        # Seller s2: complies on the 2nd, under again only on the 10th (8 days later).
        obs_row(listing="B", day="01/03/2024", price="9.00", seller="s2"),
        obs_row(listing="B", day="02/03/2024", price="13.00", seller="s2"),
        obs_row(listing="B", day="10/03/2024", price="9.00", seller="s2"),
        # Seller s3: never complies.
        obs_row(listing="C", day="01/03/2024", price="9.00", seller="s3"),
        obs_row(listing="C", day="05/03/2024", price="9.00", seller="s3"),
    ]
    at = dt.datetime(2024, 3, 1, 10, 0)
    # Made-up notice log: addresses are placeholders for the test.
    log = [(listing, 1, at, "ops@example.test") for listing in ["A", "B", "C"]]
    got = {r["seller"]: (r["notices"], r["complied"], r["relapsed"])
           for r in repeat_offenders(spark.createDataFrame(log, NOTICE_LOG), frame(spark, rows)).collect()}
    assert got == {"s1": (1, 1, 1), "s2": (1, 1, 0), "s3": (1, 0, 0)}


def test_listing_migration_reports_each_change_of_seller(spark):
    from floorline.plans.analytics import listing_migration

    r = "(RESTRITOS) Widget"
    rows = [
        obs_row(listing="A", day="01/03/2024", seller="s1", product=r, obs_id=1),
        obs_row(listing="A", day="02/03/2024", seller="s1", product=r, obs_id=2),
        obs_row(listing="A", day="04/03/2024", seller="s2", product=r, obs_id=3),
        # A day whose last row has no seller is skipped, so the change back spans it.
        obs_row(listing="A", day="05/03/2024", seller=None, product=r, obs_id=4),
        obs_row(listing="A", day="07/03/2024", seller="s1", product=r, obs_id=5),
        # Same day: the row with the higher obs_id names the day's seller.
        obs_row(listing="A", day="08/03/2024", seller="s3", product=r, obs_id=7),
        obs_row(listing="A", day="08/03/2024", seller="s1", product=r, obs_id=6),
        # Unrestricted rows and undated rows do not count.
        obs_row(listing="A", day="09/03/2024", seller="s9", product="Widget", obs_id=8),
        obs_row(listing="A", day="31/02/2024", seller="s8", product=r, obs_id=9),
        obs_row(listing="B", day="01/03/2024", seller="s1", product=r, obs_id=10),
    ]
    got = sorted(
        (x["listing_id"], x["previous_seller"], x["last_seen_before"], x["seller"], x["seen_on"], x["gap_days"])
        for x in listing_migration(frame(spark, rows)).collect()
    )
    d = dt.date
    assert got == [
        ("A", "s1", d(2024, 3, 2), "s2", d(2024, 3, 4), 2),
        ("A", "s1", d(2024, 3, 7), "s3", d(2024, 3, 8), 1),
        ("A", "s2", d(2024, 3, 4), "s1", d(2024, 3, 7), 3),
    ]


@pytest.mark.parametrize("blocks", [1, 6, 25])
def test_running_sums_match_python_for_a_hot_account_over_many_blocks(spark, blocks):
    from floorline.operators.running import with_running_sums

    rnd = random.Random(13)
    rows = []
    for i in range(300):
        account = "hot" if i < 240 else rnd.choice(["a", "b", None])
        day = rnd.choice([None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)])
        debit = rnd.choice([None, Decimal(rnd.randrange(0, 100000)) / 100])
        credit = rnd.choice([None, Decimal(rnd.randrange(0, 100000)) / 100])
        rows.append((account, day, f"f{rnd.randrange(3)}", i, debit, credit))
    schema = "account string, d date, f string, n long, debit decimal(18,2), credit decimal(18,2)"
    df = spark.createDataFrame(rows, schema)
    got = with_running_sums(df, "account", [F.asc_nulls_first("d"), "f", "n"], ["debit", "credit"], blocks=blocks)
    got = {r["n"]: (r["running_debit"], r["running_credit"]) for r in got.collect()}

    def order(r):
        return (r[1] is not None, r[1] or dt.date.min, r[2], r[3])

    want = {}
    for account in {r[0] for r in rows}:
        sums = [None, None]
        for r in sorted((r for r in rows if r[0] == account), key=order):
            for j, v in enumerate((r[4], r[5])):
                if v is not None:
                    sums[j] = v if sums[j] is None else sums[j] + v
            want[r[3]] = tuple(sums)
    assert got == want
