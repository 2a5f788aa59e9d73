import struct

import pytest

from quarry.plans.music import import_theme_files
from quarry.sources.midi import decode_notes


def midi(division, *tracks, kind=1):
    """A made-up file; every track is a list of events, each with its wait."""
    chunks = b"".join(b"MTrk" + struct.pack(">I", sum(map(len, t))) + b"".join(t) for t in tracks)
    return b"MThd" + struct.pack(">IHHH", 6, kind, len(tracks), division) + chunks


def test_tempo_changes_apply_to_all_tracks():
    tempos = [b"\x00\xff\x51\x03\x07\xa1\x20", b"\x60\xff\x51\x03\x0f\x42\x40"]  # half a second a quarter; a second from tick 96 on
    notes = [b"\x30\x90\x3c\x40", b"\x60\x80\x3c\x00", b"\x00\xff\x2f\x00"]  # from tick 48 to 144
    assert decode_notes(midi(96, tempos, notes)) == [(0.25, 1.0, 60, 64)]


def test_running_status_silent_starts_and_open_notes():
    track = [b"\x00\xf0\x02\x01\xf7", b"\x00\xc0\x05", b"\x00\x90\x3c\x40", b"\x81\x00\x3c\x00", b"\x00\x3e\x50", b"\x81\x00\xff\x2f\x00"]
    assert decode_notes(midi(128, track)) == [(0.0, 0.5, 60, 64), (0.5, 1.0, 62, 80)]


def test_ticks_of_film_frames_ignore_the_tempo():
    track = [b"\x00\xff\x51\x03\x0f\x42\x40", b"\x00\x90\x3c\x40", b"\x87\x68\x80\x3c\x00"]  # 1000 ticks later
    assert decode_notes(midi((256 - 25) << 8 | 40, track)) == [(0.0, 1.0, 60, 64)]


@pytest.mark.parametrize("broken", [b"", b"RIFF" + bytes(20), midi(96, [b"\x00\x90\x3c\x40"])[:-2], midi(96, [b"\x00\x3c\x40"]),
                                    midi(96, [b"\x00\x90\x3c"])])
def test_broken_files_are_errors(broken):
    with pytest.raises(ValueError):
        decode_notes(broken)


def test_library_gives_theme_and_sequence_without_hidden_files(spark, tmp_path):
    (tmp_path / "calm sea").mkdir()
    (tmp_path / "calm sea" / "7.mid").write_bytes(midi(96, [b"\x00\x90\x3c\x40", b"\x60\x80\x3c\x00"]))
    (tmp_path / "calm sea" / "8.mid").write_bytes(midi(96))
    (tmp_path / "calm sea" / ".9.mid").write_bytes(b"not read")
    (tmp_path / "calm sea" / "notes.txt").write_bytes(b"not read")
    assert [tuple(r) for r in import_theme_files(spark, str(tmp_path)).collect()] == [(7, "calm sea", 0.0, 0.5, 60, 64)]
