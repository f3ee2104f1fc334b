"""Text that was written as UTF-8 and read in a one-byte encoding (Windows-1252 or Latin-1).

All of it is column expressions, so texts are checked inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Windows-1252 has printable characters where Latin-1 has the controls of the same byte; five bytes have none.
_WINDOWS_BYTES = {b: char for b in range(0x80, 0xA0) if (char := bytes([b]).decode("cp1252", "ignore"))}
BEYOND_ASCII = r"[^\x00-\x7F]"
BEYOND_LATIN = r"[^\x00-\xFF]"


def decoded_once(text: Column) -> Column:
    """The text that the characters' bytes spell in UTF-8; null if ``text`` is not mis-encoded.

    A text is mis-encoded if all its characters have a byte, one of them is beyond
    ASCII, and the bytes are valid UTF-8. Correct text such as ``café`` never is.
    """
    latin = F.translate(text, "".join(_WINDOWS_BYTES.values()), "".join(map(chr, _WINDOWS_BYTES)))
    spelled = F.encode(F.regexp_replace(latin, BEYOND_LATIN, "?"), "ISO-8859-1").cast("string")
    return F.when(text.rlike(BEYOND_ASCII) & ~latin.rlike(BEYOND_LATIN), F.try_validate_utf8(spelled))


def readable(text: Column) -> Column:
    """The readable form of a mis-encoded text, decoded as often as it was mis-encoded; null for correct text.

    Every decoding turns two or more characters beyond ASCII into one, so the
    logarithm of the length bounds how many there can be.
    """
    rounds = F.sequence(F.lit(1), F.ceil(F.log2(F.length(text) + 1)).cast("int") + 1)
    again = F.aggregate(rounds, text, lambda found, _: F.coalesce(decoded_once(found), found))
    return F.when(decoded_once(text).isNotNull(), again)
