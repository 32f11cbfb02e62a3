"""Fraud probabilities over made-up transactions."""

import math
import random

from ledgerline.plans import fraud

HEADER = "transaction_id,amount,transaction_hour,merchant_category,foreign_transaction,location_mismatch,device_trust_score,velocity,age,is_fraud,id,time"


def _tables(spark, folder, label_later):
    pick = random.Random(3)
    lines = [HEADER]
    for i in range(6000):
        foreign, late = pick.random() < 0.3, i >= 4000
        bad = pick.random() < (0.35 if foreign else 0.08)
        day = "03" if late else "02"
        lines.append(f"{i},{pick.uniform(1, 90):.2f},{i % 24},{pick.choice(['Toys', 'Travel'])},{int(foreign)},0,50,1,30,{int(label_later if late and label_later is not None else bad)},C{i % 50},2024-06-{day} {i % 24:02}:00:00")
    rows = [("f", n, line) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{folder}/card_feed_lines.parquet")
    return str(folder)


def test_probabilities_beat_the_rates_of_foreign_transactions(spark, tmp_path):
    rows = fraud.card_fraud_probability(spark, _tables(spark, tmp_path / "a", None)).collect()
    assert len(rows) == 2000 and all(0 < r.fraud_probability < 1 for r in rows)
    loss = -sum(math.log(r.fraud_probability if r.is_fraud else 1 - r.fraud_probability) for r in rows) / len(rows)
    base = sum(r.is_fraud for r in rows) / len(rows)
    assert loss < -(base * math.log(base) + (1 - base) * math.log(1 - base)) * 0.97
    # Later labels change nothing.
    changed = fraud.card_fraud_probability(spark, _tables(spark, tmp_path / "b", 1)).collect()
    assert {r.line_no: r.fraud_probability for r in rows} == {r.line_no: r.fraud_probability for r in changed}


def test_nothing_to_learn_from(spark, tmp_path):
    rows = fraud.card_fraud_probability(spark, _tables(spark, tmp_path / "c", None), cutoff="2020-01-01 00:00:00")
    assert rows.count() == 6000 and rows.where("fraud_probability <= 0 OR fraud_probability >= 1").count() == 0
