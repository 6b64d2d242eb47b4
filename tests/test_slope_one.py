"""Slope One keeps one tile of rating differences in memory and streams user queries without buffering them."""

import pyarrow as pa

from tastemill.operators.slope_one import _predict_batches

PIECE_KEY = {"block": 0, "other_block": 0, "piece": 0}


def test_queries_are_processed_without_buffering():
    consumed_users = []

    def generate_batches():
        difference = {
            "is_question": False,
            "item_id": 1,
            "other_id": 2,
            "n_shared": 2,
            "lead": 3.0,
        }
        yield pa.RecordBatch.from_pylist([PIECE_KEY | difference])
        for user in range(3):
            consumed_users.append(user)
            query = {
                "user_id": user,
                "items": [1, 9],
                "other_items": [2, 8],
                "other_values": [3.0, 5.0],
            }
            # The last user's query targets a tile that has no rating differences.
            yield pa.RecordBatch.from_pylist(
                [PIECE_KEY | query | {"is_question": True, "other_block": user // 2}]
            )

    results = [
        (len(consumed_users), batch.to_pydict())
        for batch in _predict_batches(generate_batches())
    ]
    expected = {"item_id": [1, 9], "votes": [9.0, 0.0], "support": [2, 0]}
    assert results == [
        (user + 1, {"user_id": [user, user]} | expected) for user in range(2)
    ]
