"""Column expressions that parse the ``Object`` field of both feeds.

Radio ``Object`` values look like ``1/4.1+5.1/2_<TID>_<FarEndTID>``: a
``shelf/slots/port`` head, then ``_``-separated terminal ids.  RF ``Object``
values name a radio unit such as ``1/4.2/1``.  Every function here returns a
``Column`` built only from Spark built-ins, so the parsing runs inside the JVM
and is planned, pruned and code-generated like any other projection.

Spark's ``split`` takes a regular expression, which is why ``+`` and ``.`` are
written as the character classes ``[+]`` and ``[.]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _object_head(obj: Column) -> Column:
    """Text of a radio Object before its first ``_`` (all of it if none)."""
    return F.substring_index(obj, "_", 1)


def _tid_tokens(obj: Column) -> Column:
    """The non-empty ``_``-separated tokens of a radio Object."""
    return F.array_remove(F.split(obj, "_"), "")


def radio_link(obj: Column | str = "Object") -> Column:
    """Normalise a radio Object into its ``slots/port`` link text.

    * head has a ``.`` and exactly three ``/`` parts (empty parts counted):
      the middle part split on ``+`` with empty tokens dropped, each token
      holding exactly one ``.`` cut at that dot, rejoined with ``+``, then
      ``/`` and the third part;
    * head has a ``.`` but another part count: head itself;
    * head has no ``.``: with three or more non-empty ``/`` parts, the second
      and third joined by ``/``; with exactly two the link is NULL (the row
      cannot be placed on a slot); with fewer, head itself.
    """
    obj = _c(obj)
    head = _object_head(obj)
    parts = F.split(head, "/")
    nonempty = F.array_remove(parts, "")
    slot_tokens = F.array_remove(F.split(F.get(parts, 1), "[+]"), "")
    cut_tokens = F.transform(
        slot_tokens,
        lambda t: F.when(F.size(F.split(t, "[.]")) == 2, F.substring_index(t, ".", 1)).otherwise(t),
    )
    dotted = F.concat(F.array_join(cut_tokens, "+"), F.lit("/"), F.get(parts, 2))
    plain = F.concat(F.get(nonempty, 1), F.lit("/"), F.get(nonempty, 2))
    has_dot = head.contains(".")
    return (
        F.when(has_dot & (F.size(parts) == 3), dotted)
        .when(~has_dot & (F.size(nonempty) >= 3), plain)
        .when(~has_dot & (F.size(nonempty) == 2), F.lit(None).cast("string"))
        .otherwise(head)
    )


def radio_tid(obj: Column | str = "Object") -> Column:
    """Near-end terminal id: second-to-last non-empty ``_`` token, if there are three or more."""
    tokens = _tid_tokens(_c(obj))
    return F.when(F.size(tokens) > 2, F.element_at(tokens, -2)).otherwise(F.lit(""))


def radio_far_end_tid(obj: Column | str = "Object") -> Column:
    """Far-end terminal id: last non-empty ``_`` token, or ``''`` when there is none."""
    tokens = _tid_tokens(_c(obj))
    return F.coalesce(F.try_element_at(tokens, F.lit(-1)), F.lit(""))


def radio_slots(link: Column | str = "Link") -> Column:
    """Slot list of a link: text before its first ``/``, split on every ``+``.

    Empty and repeated slots are kept, in order.
    """
    return F.split(F.substring_index(_c(link), "/", 1), "[+]")


def radio_port(link: Column | str = "Link") -> Column:
    """Port of a link: text between its first and second ``/``, ``''`` without a ``/``."""
    return F.split_part(_c(link), F.lit("/"), F.lit(2))


def rf_slot(obj: Column | str = "Object") -> Column:
    """Slot of an RF Object.

    With a ``.``: the text before the first ``.``, after its last ``/`` (``''``
    without a ``/``).  Without a ``.`` but with a ``/``: the text before the
    first ``+`` with ``+`` appended.  Otherwise ``''``.
    """
    obj = _c(obj)
    return (
        F.when(obj.contains("."), F.regexp_extract(F.substring_index(obj, ".", 1), "/([^/]*)$", 1))
        .when(obj.contains("/"), F.concat(F.substring_index(obj, "+", 1), F.lit("+")))
        .otherwise(F.lit(""))
    )


def rf_port(obj: Column | str = "Object") -> Column:
    """Port of an RF Object.

    Split on ``.`` dropping empty tokens, take the second token, split it on
    ``/`` and take the first non-empty piece; ``''`` when any step finds
    nothing (which covers every Object without a ``.``).
    """
    obj = _c(obj)
    second = F.get(F.array_remove(F.split(obj, "[.]"), ""), 1)
    return F.coalesce(F.get(F.array_remove(F.split(second, "/"), ""), 0), F.lit(""))
