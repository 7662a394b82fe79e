"""Held-out check of the payment delay model: trained on settlements up to a
cut-off, it predicts later settlements better than one ledger-wide median."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import delay_model
from ledgerflow.sources.ledger_io import read_ledger

CUTOFF = dt.date(2025, 6, 30)


def test_beats_the_global_median_on_later_settlements(spark, data_dir):
    ledger = read_ledger(spark, f"{data_dir}/sf0.01")
    train = delay_model.settled_invoices(ledger, settled_by=CUTOFF).filter(
        F.col("settled_on") <= F.lit(CUTOFF)
    )
    prior = delay_model.overall_median(train)
    median_lateness = delay_model.overall_median(train, "lateness")
    model = delay_model.fit(train, prior)
    later = delay_model.settled_invoices(ledger).filter(F.col("settled_on") > F.lit(CUTOFF))
    scored = later.join(model, "customer_id", "left").select(
        F.abs(F.col("days_to_pay") - F.coalesce("expected_days", F.lit(prior))).alias("err_model"),
        F.abs(F.col("lateness") - F.lit(median_lateness)).alias("err_median_lateness"),
        F.abs(F.col("lateness")).alias("err_due_date"),
    )
    errors = scored.agg(
        F.avg("err_model").alias("m"),
        F.avg("err_median_lateness").alias("l"),
        F.avg("err_due_date").alias("d"),
        F.count("*").alias("n"),
    ).first()
    assert errors.n > 100
    assert errors.m < errors.l and errors.m < errors.d


def test_forecast_covers_every_open_invoice(spark, data_dir):
    from ledgerflow.model import AR
    from ledgerflow.operators.balances import open_invoices

    ledger = read_ledger(spark, f"{data_dir}/odd")
    today = dt.date(2026, 6, 30)
    forecast = delay_model.payment_delay_forecast(ledger, today)
    assert forecast.count() == open_invoices(ledger, AR).count()
    assert forecast.filter(F.col("expected_payment_date") < F.lit(today)).count() == 0
