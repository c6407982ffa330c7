"""Results that a worker keeps between texts and tasks, within a bound of memory."""

from __future__ import annotations

ENTRY_BYTES = 160  # what an entry takes besides its characters, about


class ByteCache(dict):
    """Text -> encoded bytes, in at most ``max_bytes``.

    When half of them are used, the entries become the older half and what was there before
    is forgotten; ``recall`` brings an entry back that is still in use.
    """

    def __init__(self, max_bytes: int):
        super().__init__()
        self.max_bytes = max_bytes
        self.taken = 0
        self.older: dict[str, bytes] = {}

    def keep(self, key: str, value: bytes) -> None:
        size = ENTRY_BYTES + 2 * len(key) + len(value)
        if self.taken + size > self.max_bytes // 2:
            self.older = self.copy()
            self.clear()
            self.taken = 0
        if size <= self.max_bytes // 2:
            self[key] = value
            self.taken += size

    def recall(self, key: str) -> bytes | None:
        value = self.older.get(key)
        if value is not None:
            self.keep(key, value)
        return value
