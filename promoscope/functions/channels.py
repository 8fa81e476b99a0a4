"""Channel lists of offers.

An offer's ``channels`` text is a Python list literal such as
``['web', 'email']``. Two readings exist: the literal reading (clean names,
unreadable text gives no channel) and the plain text split used by SQL
reports (brackets removed, split on commas, pieces trimmed; quotes stay).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promoscope.functions.literals import string_list


def channel_list(channels: Column) -> Column:
    """Distinct channel names of a list literal; NULL when unreadable."""
    return string_list(channels)


def split_list_text(channels: Column) -> Column:
    """Pieces of the text with ``[`` and ``]`` removed, split on commas and
    trimmed of spaces; quotes survive, and ``[]`` gives the empty piece."""
    pieces = F.split(F.translate(channels, "[]", ""), ",")
    return F.transform(pieces, lambda p: F.trim(p))
