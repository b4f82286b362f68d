"""Words as the text comparisons count them."""

import pyarrow as pa
import pyarrow.compute as pc

# ASCII letters in lower case; digits and all bytes from 0x80 stay; anything else separates words
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_words(text: str | bytes | None) -> list[bytes]:
    """Words of a text, given as such or in UTF-8, in lower case (ASCII only) as UTF-8."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(WORD_BYTES).split()


def words_of_all(texts: list[str | bytes | None]) -> pa.Array:
    """The words of many texts, as `split_words` finds them, in one array.

    A zero byte, which no word holds, stands before the first text and after
    each text.
    """
    raw = [(text.encode() if isinstance(text, str) else text or b"").translate(WORD_BYTES) for text in texts]
    joined = b"\0 " + b" \0 ".join([*raw, b""])
    return pc.ascii_split_whitespace(pa.array([joined.rstrip()], pa.binary()).view(pa.string())).values.view(pa.binary())
