"""Fill-in-the-middle examples: texts cut in three and put in another order, and back.

A batch of texts is one run of bytes. Each cut adds to a difference array how much further the bytes after
it move; its running sum is every byte's shift. One scatter then writes all outputs of the
batch, and the inverse gather restores the texts from the outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.common import free_name

SEED = 42
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
MARK = 3
# Order of the parts in each form's output, by their place in the text (prefix, middle, suffix).
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
FORM_PERCENT, SPM_PERCENT = 50, 80
# Bytes moved at once; a longer text is moved by itself.
BATCH_BYTES = 4 << 20
_OPENING, _CLOSING, _NAMES = ord("<"), ord(">"), np.frombuffer(b"PMS", np.uint8)
FORMS = ("plain", "psm", "spm")


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and the start offsets (one more than texts) of consecutive parts of ``texts``, null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, "right")) - 1)
        part = offsets[first : last + 1]
        yield data[part[0] : part[-1]], part - part[0]
        first = last


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(data)]).cast(pa.large_string())


def _marks(data: np.ndarray) -> np.ndarray:
    """Places where a mark starts."""
    at = np.flatnonzero(data[:-2] == _OPENING) if len(data) >= MARK else np.empty(0, np.int64)
    return at[(data[at + 2] == _CLOSING) & np.isin(data[at + 1], _NAMES)]


def _cuts(data: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of units, and where its prefix and its middle end.

    A unit is a word with the white space before it; white space at the end of a text is one too.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    last = np.zeros(len(data), bool)
    last[starts[1:][starts[1:] > starts[:-1]] - 1] = True
    ends = np.flatnonzero(last | (~space & np.append(space[1:], True)))
    before = np.searchsorted(ends, starts)
    n = np.diff(before)
    taken = np.sort(draws % (n + 1)[:, None], axis=1)
    bounds = np.append(ends + 1, 0)
    cut = lambda k: np.where(k > 0, bounds[before[:-1] + k - 1], starts[:-1])
    return n, cut(taken[:, 0]), cut(taken[:, 1])


def _shifts(bounds: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Every byte's shift, for parts that start at ``bounds`` (in order) and move to ``to``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, bounds, np.diff(to - bounds, prepend=0))
    return np.cumsum(steps[:-1])


def _moved(order: np.ndarray, lengths: np.ndarray, starts: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Where each text's three parts start in the output, given the part at each of its places."""
    room = np.take_along_axis(lengths, order, 1) + MARK * marked[:, None]
    places = starts[:, None] + np.cumsum(room, axis=1) - room + MARK * marked[:, None]
    to = np.empty_like(places)
    np.put_along_axis(to, order, places, 1)
    return to


_ORDER = np.array([(0, 1, 2), ORDERS["psm"], ORDERS["spm"]])


def _transform(texts: pa.Array, draws: np.ndarray) -> pa.Array:
    """Struct ``n, form, prefix_chars, middle_chars, output`` per text, for four draws each."""
    out, done = [], 0
    for data, starts in _pieces(texts):
        k = len(starts) - 1
        h = draws[done : done + k]
        done += k
        n, first, second = _cuts(data, starts, h[:, :2])
        marks = _marks(data)
        inside = np.searchsorted(starts, marks, "right") - 1
        own = marks + MARK <= starts[inside + 1]
        plain = (np.diff(starts) == 0) | (h[:, 2] % 100 >= FORM_PERCENT)
        plain[inside[own]] = True
        form = np.where(plain, 0, np.where(h[:, 3] % 100 < SPM_PERCENT, 2, 1))

        bounds = np.stack([starts[:-1], first, second], axis=1)
        lengths = np.diff(np.concatenate([bounds, starts[1:, None]], axis=1), axis=1)
        out_starts = np.concatenate([[0], np.cumsum(np.diff(starts) + 3 * MARK * ~plain)])
        to = _moved(_ORDER[form], lengths, out_starts[:-1], ~plain)
        made = np.empty(out_starts[-1], np.uint8)
        made[np.arange(len(data)) + _shifts(bounds.ravel(), to.ravel(), len(data))] = data
        for part, name in enumerate(("prefix", "middle", "suffix")):
            made[to[~plain, part][:, None] - MARK + np.arange(MARK)] = np.frombuffer(MARKS[name].encode(), np.uint8)

        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        count = lambda a, b: pa.array(chars[b] - chars[a], pa.int64(), mask=plain)
        columns = [pa.array(n, pa.int64()), pa.array(np.array(FORMS, object)[form], pa.string()), count(bounds[:, 0], first), count(first, second), _texts(made, out_starts).cast(pa.string())]
        out.append(pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"]))
    return pa.concat_arrays(out) if out else pa.array([], RESULT)


RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts behind ``outputs``, found from these and their forms alone."""
    kinds = np.array([FORMS.index(f) for f in forms.to_pylist()], np.int64)
    out, done = [], 0
    for data, starts in _pieces(outputs):
        form = kinds[done : done + len(starts) - 1]
        done += len(form)
        moved = form > 0
        text_starts = np.concatenate([[0], np.cumsum(np.diff(starts) - 3 * MARK * moved)])
        # Each place of an output that isn't plain starts after a mark and ends before the next.
        marks = _marks(data)
        marks = marks[moved[np.searchsorted(starts, marks, "right") - 1]].reshape(-1, 3)
        places = np.repeat(starts[:-1, None], 3, axis=1)
        places[moved] = marks + MARK
        ends = np.concatenate([places[:, 1:] - MARK * moved[:, None], starts[1:, None]], axis=1)
        order = _ORDER[form]
        was, length = np.empty_like(places), np.zeros_like(places)
        np.put_along_axis(was, order, places, 1)
        np.put_along_axis(length, order, np.where(moved[:, None], ends - places, 0), 1)
        length[~moved, 2] = np.diff(starts)[~moved]
        bounds = text_starts[:-1, None] + np.cumsum(length, axis=1) - length
        texts = data[np.arange(text_starts[-1]) + _shifts(bounds.ravel(), was.ravel(), int(text_starts[-1]))]
        out.append(_texts(texts, text_starts).cast(pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def _draws(doc_id: Column) -> Column:
    """Four numbers of 32 bits from the hash of ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id, text``) with ``n, form, prefix_chars, middle_chars, output``.

    A text of ``n`` units (words with the white space before them) is cut at two of their ends, drawn from the hash of its doc_id. Half of the texts
    stay plain, as do empty ones and those that hold a mark; for these the two lengths are null. In form psm the output is prefix, suffix and middle,
    in form spm suffix, prefix and middle, each after its mark. Null texts count as empty and a null doc_id as an empty one; rows with the same doc_id
    and text give the same output. Columns of ``docs`` named like an added one keep their name, and the added one gets an underscore.
    """

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def transform(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return _transform(texts, np.asarray(draws.flatten()).reshape(-1, 4))

    made = free_name(docs, "made")
    rows = docs.withColumn(made, transform("text", _draws(F.col("doc_id"))))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], *[F.col(made)[f.name].alias(free_name(docs, f.name)) for f in RESULT])


def restored(output: Column, form: Column) -> Column:
    """The exact text behind an output of ``fill_in_middle``; a null text comes back empty."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return _restore(outputs, forms)

    return restore(output, form)
