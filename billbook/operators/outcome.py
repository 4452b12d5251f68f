"""Result of a bulk state transition.

A transition judges a batch of requests against the stored tables and returns
``Outcome``: one result row per request (with ``reason`` NULL when accepted),
the new or updated rows per table, the ids deleted per table, and the names of
the tables that only gain rows. Writing the
outcome is a separate step (``billbook.plans.changes``), so the same outcome
can be inspected, tested or written.

Batches follow one rule: the result equals applying the requests one by one in
``(ts, request_id)`` order. Copies of a request (same ``request_id``) count once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class Outcome:
    result: DataFrame
    changes: dict[str, DataFrame] = field(default_factory=dict)
    deleted: dict[str, DataFrame] = field(default_factory=dict)
    added: frozenset[str] = frozenset()


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Delivered copies of a request count once.

    Rows with the same ``request_id`` are exact copies, so a plain
    ``distinct`` (a hash aggregate on the row) removes them.
    """
    return requests.distinct()
