"""A bounded memory of results that a worker needs again and again."""

from __future__ import annotations


class Remembered(dict):
    """What `make` gives for each key, kept in two generations of at most `size` keys.

    When the newer one is full it becomes the older, and only what is asked for again returns from
    there. So frequent keys stay, however many rare ones pass by.
    """

    def __init__(self, size: int) -> None:
        super().__init__()
        self.size = size
        self.older: dict = {}

    def make(self, key: object) -> object:
        raise NotImplementedError

    def __missing__(self, key: object) -> object:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
