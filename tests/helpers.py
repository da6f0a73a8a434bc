"""Builders of small raw tables for tests; every id, label and time they produce is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carescore.functions.weights import load_profile
from carescore.sources.tables import SCHEMAS

AS_OF = dt.datetime(2026, 7, 1)

# A small weight profile: a handful of labels per dimension and each default.
SMALL_PROFILE = [
    ("ticket_type", "Complaint", "-5"), ("ticket_type", "CUSTOMER", "-4"), ("ticket_type", "Requirement", "-2"),
    ("ticket_type", None, "-1"),
    ("ticket_fault", "ONT", "-5"), ("ticket_fault", "Physical Link", "-5"), ("ticket_fault", "Slow Browse", "-5"),
    ("ticket_fault", "HOSTEX", "-3.5"), ("ticket_fault", "Joy Box", "-2.5"), ("ticket_fault", "Billing", "-0.5"),
    ("ticket_fault", None, "-2"),
    ("ticket_sub_fault", "RED", "-5"), ("ticket_sub_fault", "Low Optical Power", "-3"),
    ("ticket_sub_fault", "Wireless", "-2"), ("ticket_sub_fault", "OFF", "-0.5"), ("ticket_sub_fault", None, "-1"),
    ("call_group", "Complaint", "-5"), ("call_group", "Missed CTI", "-2"), ("call_group", "Sales", "-0.5"),
    ("call_group", None, "-1"),
    ("call_fault", "ONT", "-5"), ("call_fault", "Physical Link", "-5"), ("call_fault", "Slow Browse", "-5"),
    ("call_fault", "HOSTEX", "-4"), ("call_fault", "Billing", "-2"), ("call_fault", "Joy Box", "-1"),
    ("call_fault", "Call Dropped", "0"), ("call_fault", None, "-2"),
    ("call_sub_type", "RED", "-5"), ("call_sub_type", "OFF", "-5"), ("call_sub_type", "Low Optical Power", "-4.5"),
    ("call_sub_type", "Wireless", "-2"), ("call_sub_type", "None", "-0.5"), ("call_sub_type", None, "-1"),
    ("outage_type", "Full Outage", "1"), ("outage_type", "Fiber cut", "1"),
    ("outage_type", "Partial Service Outage", "0.6"), ("outage_type", "Planned Maintenance", "0.2"),
    ("outage_type", None, "0.5"),
    ("activity_service", "INTERNET", "1"), ("activity_service", "VIDEO", "0.3"), ("activity_service", "POTS", "0.2"),
    ("activity_service", None, "-1"),
]


def weights_df(spark, rows=SMALL_PROFILE):
    return spark.createDataFrame([(d, l, Decimal(w)) for d, l, w in rows], SCHEMAS["score_weights"])


def small_profile(spark):
    return load_profile(weights_df(spark))


def ago(hours: float) -> dt.datetime:
    return AS_OF - dt.timedelta(hours=hours)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def raw_sources(spark, calls=(), tickets=(), outages=(), activities=()):
    return {
        "calls": table(spark, "call_records", list(calls)),
        "tickets": table(spark, "ticket_records", list(tickets)),
        "outages": table(spark, "outage_events", list(outages)),
        "activities": table(spark, "field_activities", list(activities)),
    }


def call(uid, ts, minutes, group="unlisted", fault="unlisted", sub="unlisted", comments=None, location=None):
    return (uid, ts, None if minutes is None else str(minutes), group, fault, sub, comments, location)


def ticket(tid, uid, created, closed, ttype="unlisted", fault="unlisted", sub="unlisted"):
    return (tid, uid, ttype, fault, sub, created, closed)


def outage(uid, ts_text, hours, etype="unlisted", description=None, location=None):
    return (uid, hours, etype, ts_text, description, location)


def activity(uid, ts, hours, service="unlisted", status="COMPLETED", name=None, location=None):
    return (uid, hours, ts, service, status, name, location)


def fmt(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")
