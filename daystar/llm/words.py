"""Words of texts as search and matching see them."""

from __future__ import annotations

# Letters in lower case, digits and non-ASCII bytes; blanks for everything else.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and non-ASCII characters, A-Z as a-z."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
