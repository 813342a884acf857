"""Test cases pairing each query that has an exact result with its reference SQL."""

from collections.abc import Callable
from typing import NamedTuple
from tillhouse.dimensions import queries as dimensions
from tillhouse.quality import queries as quality


class SqlCase(NamedTuple):
    query: Callable
    sql: str
    sorted_by: str = ""
    open_columns: str = ""

    @property
    def name(self):
        return self.query.__name__
