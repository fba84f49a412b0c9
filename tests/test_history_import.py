"""The import of the history groups only rows whose key may occur again."""

import pytest

from kwledger.operators import history as H

from tests.helpers import build_inputs, history_row


@pytest.mark.parametrize("bits", [H.BITMAP_BITS, 1])
def test_only_repeated_keys_are_grouped(spark, monkeypatch, bits):
    # With a single bit every key seems to occur again, and still only equal ones collapse.
    monkeypatch.setattr(H, "BITMAP_BITS", bits)
    keys = ["gold", "Gold", "loan", None, "gold", None, "gold"]
    history = build_inputs(spark, [], [], [history_row(i, "SG", "A", k, "-", "Jan", 2022, 10 * i) for i, k in enumerate(keys)]).master_history
    single, repeated = ([(r["keywords"], r["row_no"], r["search_volume"]) for r in part.collect()] for part in H.split_history(history))
    assert sorted(single + repeated, key=str) == sorted([("gold", 6, 60), ("Gold", 1, 10), ("loan", 2, 20), (None, 5, 50)], key=str)
    assert len(single) == (2 if bits > 1 else 0)
