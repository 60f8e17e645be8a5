"""Long ledger records, same-named printouts, account names and notice times in any time zone."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from floorline.functions.groups import client_slug
from floorline.plans.cycle import report_banner_check
from floorline.plans.daily import restricted_report_rows, write_client_reports
from floorline.plans.ledger import account_balances, ledger_entries
from floorline.plans.notices import notice_escalation
from floorline.session import run_folder
from floorline.sources.schemas import OBSERVATIONS, STREAK_STATE

ENTRY = "02/01/2025 Compra 1/2/3 ORI EST UN 1.000,00 0,00 3.1.21"


def ledger_lines(spark, lines):
    return spark.createDataFrame([("a.txt", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")


def test_a_long_record_without_amounts_is_rejected(spark):
    appendix = ["03/01/2025 Anexo 1/2/3 ORI EST UN", *(f" linha {chr(97 + i % 26)} do anexo" for i in range(5000))]
    entries, rejects = ledger_entries(ledger_lines(spark, [ENTRY, *appendix]))
    assert [r["line_no"] for r in entries.collect()] == [1]
    assert [r["line_no"] for r in rejects.collect()] == [2]


def test_continuation_text_is_no_part_of_an_account(spark):
    entries, _ = ledger_entries(ledger_lines(spark, [ENTRY, "   parcela 2 de 6", ENTRY]))
    rows = sorted(account_balances(entries).collect(), key=lambda r: r["line_no"])
    assert [(r["counter_account"], float(r["balance"])) for r in rows] == [("3.1.21", 1000.0), ("3.1.21", 2000.0)]


def test_reports_of_clients_with_any_name_are_found(spark):
    clients = ["Som\tLuz", "D'Avila: Som", "A/B", "A B", 'x="%2F"*?', "Só\x01{a}", "fim."]
    rows = [(i, f"L{i}", "31/01/2025", "1", "(RESTRITOS) p", None, None, None, None, "s", f"{c}-Ana", None) for i, c in enumerate(clients)]
    state = spark.createDataFrame([(f"L{i}", "01/01/2025", 9) for i in range(len(clients))], STREAK_STATE)
    day = dt.date(2025, 1, 31)
    report = restricted_report_rows(spark.createDataFrame(rows, OBSERVATIONS), state, day)
    _, manifest = write_client_reports(spark, report, run_folder(spark, "client_names_test"), day)
    found = manifest.withColumn("slug", client_slug("client")).collect()
    assert sorted(r["client"] for r in found) == sorted(clients) and len({r["path"] for r in found}) == len(clients)
    for r in found:
        assert r["report_key"].startswith(f"{r['slug']}-")
        assert [x["client"] for x in spark.read.parquet(r["path"]).collect()] == [r["client"]]
    assert all(r["ready"] for r in report_banner_check(spark, manifest).collect())


PIECES = ["Compra", "de", "papel\x85", "a\x85b", "\u2028", "01/02/2025", "1/2/3", "12/3/4", "ORI", "EST", "01", "10", "1.000,00", "-5,1", "0,00", "1.23", "3.1.21", "é"]


def slow_entry(record: str):
    """Fields by trying every place of the batch from the right, then the first two amounts side by side."""
    tokens = [(m.start(), m[0]) for m in re.finditer(r"[^ \t\n\x0b\f\r]+", record)]
    amount = re.compile(r"-?(?:\d{1,3}(?:\.\d{3})+|\d+)(?:,\d*)?", re.ASCII)
    if not re.fullmatch(r"\d\d/\d\d/\d{4}", tokens[0][1], re.ASCII):
        return None
    for b in range(len(tokens) - 1, 0, -1):
        if not re.fullmatch(r"\d+/\d+/\d+", tokens[b][1], re.ASCII):
            continue
        for d in range(b + 4, len(tokens) - 1):
            if amount.fullmatch(tokens[d][1]) and amount.fullmatch(tokens[d + 1][1]):
                text = record[tokens[1][0] : tokens[b - 1][0] + len(tokens[b - 1][1])] if b > 1 else ""
                rest = record[tokens[d + 2][0] :] if d + 2 < len(tokens) else ""
                return (tokens[0][1], text, *(tokens[b + i][1] for i in range(4)), rest.strip())
    return None


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_escalation_is_the_same_in_every_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        state = spark.createDataFrame([("L1", "01/01/2025", 9), ("L2", "01/01/2025", 9)], "listing_id string, first_day string, streak_days long")
        sent = [("L1", 1, dt.datetime(2025, 1, 8)), ("L2", 1, dt.datetime(2025, 1, 8, 0, 1))]
        log = spark.createDataFrame(sent, "listing_id string, level int, sent_at timestamp_ntz")
        assert [r["listing_id"] for r in notice_escalation(state, log, dt.datetime(2025, 1, 10)).collect()] == ["L1"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
