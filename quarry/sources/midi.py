"""Notes of Standard MIDI Files, one row per note, decoded by Spark tasks from the files' bytes."""

from __future__ import annotations

import struct
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import scan_files

NOTE_COLUMNS = "path string, start double, end double, pitch int, velocity int"
DEFAULT_TEMPO = 500_000  # microseconds per quarter note until a file sets another

# Bytes after the status byte of a channel message, by the status byte's upper half.
MESSAGE_LENGTH = {0x8: 2, 0x9: 2, 0xA: 2, 0xB: 2, 0xC: 1, 0xD: 1, 0xE: 2}


def _number(data: bytes, at: int) -> tuple[int, int]:
    """A variable-length number and the place after it: seven bits a byte, the last byte below 128."""
    value = 0
    while True:
        value = value << 7 | data[at] & 0x7F
        at += 1
        if data[at - 1] < 0x80:
            return value, at


def _track_notes(data: bytes, tempos: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(start tick, end tick, pitch, velocity) of a track's notes; tempo changes are added to ``tempos``.

    An end belongs to the oldest sounding note of its channel and pitch.  Notes that never end last until the track does.
    """
    sounding: dict[tuple[int, int], deque[tuple[int, int]]] = defaultdict(deque)
    at = tick = status = 0
    while at < len(data):
        wait, at = _number(data, at)
        tick += wait
        if data[at] >= 0x80:
            status, at = data[at], at + 1
        if status >= 0xF0:
            kind = data[at] if status == 0xFF else None
            length, at = _number(data, at + (status == 0xFF))
            if kind == 0x51:
                tempos.append((tick, int.from_bytes(data[at:at + length], "big")))
            at += length
            continue
        if not status:
            raise ValueError("an event without a status")
        message, channel, pitch = status >> 4, status & 0xF, data[at]
        if message == 0x9 and data[at + 1]:
            sounding[channel, pitch].append((tick, data[at + 1]))
        elif message in (0x8, 0x9) and sounding[channel, pitch]:
            start, velocity = sounding[channel, pitch].popleft()
            yield start, tick, pitch, velocity
        at += MESSAGE_LENGTH[message]
    for (_, pitch), notes in sounding.items():
        for start, velocity in notes:
            yield start, tick, pitch, velocity


def decode_notes(content: bytes) -> list[tuple[float, float, int, int]]:
    """(start, end, pitch, velocity) of a file's notes, times in seconds.  Bytes that aren't such a file raise ValueError."""
    if content[:4] != b"MThd" or len(content) < 14:
        raise ValueError("no MIDI header")
    header, _, _, division = struct.unpack(">IHHH", content[4:14])
    at, notes, tempos = 8 + header, [], [(0, DEFAULT_TEMPO)]
    try:
        while at + 8 <= len(content):
            name, length = struct.unpack(">4sI", content[at:at + 8])
            if at + 8 + length > len(content):
                raise ValueError("a chunk is cut off")
            if name == b"MTrk":
                notes.extend(_track_notes(content[at + 8:at + 8 + length], tempos))
            at += 8 + length
    except (IndexError, KeyError) as broken:
        raise ValueError("a track holds a broken event") from broken
    if division & 0x8000:  # ticks are parts of a film frame, whatever the tempo
        frames, parts = 256 - (division >> 8), division & 0xFF
        per_second = frames * parts if frames != 29 else 30_000 / 1001 * parts
        return [(start / per_second, end / per_second, pitch, velocity) for start, end, pitch, velocity in notes]

    # Elapsed microseconds times ticks per quarter are whole numbers, so times are as exact as a double can hold them.
    tempos.sort(key=lambda change: change[0])
    ticks, elapsed = [t for t, _ in tempos], [0]
    for (before, tempo), (now, _) in zip(tempos, tempos[1:], strict=False):
        elapsed.append(elapsed[-1] + (now - before) * tempo)

    def seconds(tick: int) -> float:
        i = bisect_right(ticks, tick) - 1
        return (elapsed[i] + (tick - ticks[i]) * tempos[i][1]) / (division * 1_000_000)

    return [(seconds(start), seconds(end), pitch, velocity) for start, end, pitch, velocity in notes]


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            try:
                notes = decode_notes(content)
            except ValueError as broken:
                raise ValueError(f"{path}: {broken}") from broken
            out = pd.DataFrame(notes, columns=["start", "end", "pitch", "velocity"])
            out.insert(0, "path", path)
            yield out


def read_midi_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes of all ``.mid`` files below ``root``, hidden ones (a name starting with a dot) left out.

    Each file is read and decoded by one task.  A file that isn't valid stops the read with an error that names it.
    """
    return scan_files(spark, root, "*.mid").select("path", "content").mapInPandas(_decoded, NOTE_COLUMNS)
