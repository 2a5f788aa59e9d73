"""Themed note sequences: catalogue, sampling, 16-bar windows, latent blends.

Notes decoded from music files (one sequence per file, grouped by theme) are
catalogued, sampled, cut into distinct 16-bar windows and laid end to end.
Encoded 16-bar segments (64-value latent vectors) are paired and
interpolated along the arc between them, which is how two excerpts are
blended.  Hidden files (a name starting with '.') are never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.sampling import seeded_hash, unit_draw
from quarry.operators.sequences import next_in_order, running_total_before
from quarry.sources.midi import read_midi_notes
from quarry.sources.tables import read_table

WINDOW_BARS = 16
SEGMENT_SECONDS = 32.0


def load_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "notes")


def import_theme_files(spark: SparkSession, root: str) -> DataFrame:
    """Notes of a library of MIDI files, ``<root>/<theme>/<seq_id>.mid``, with times in seconds; hidden files are skipped."""
    place = F.split("path", "/")
    return read_midi_notes(spark, root).select(
        F.regexp_extract(F.element_at(place, -1), r"^(-?\d+)\.mid$", 1).cast("bigint").alias("seq_id"), F.element_at(place, -2).alias("theme"),
        "start", "end", "pitch", "velocity")


def visible(notes: DataFrame) -> DataFrame:
    """Notes of files whose name (the part of the path after the last '/') does not start with '.'."""
    name = F.element_at(F.split("path", "/"), -1)
    return notes.filter(~name.startswith("."))


def catalog_of(notes: DataFrame) -> DataFrame:
    return visible(notes).groupBy("seq_id").agg(
        F.first("theme").alias("theme"), F.first("path").alias("path"), F.count(F.lit(1)).alias("notes"),
        (F.max("bar") + 1).cast("int").alias("bars"), F.max("end").alias("duration"))


def theme_file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable note files per theme with their size in notes, bars and seconds."""
    return catalog_of(load_notes(spark, tables_dir))


THEME_FILE_CATALOG_SQL = """
SELECT seq_id, first(theme) AS theme, first(path) AS path, CAST(count(*) AS BIGINT) AS notes,
       CAST(max(bar) + 1 AS INTEGER) AS bars, max("end") AS duration
FROM notes WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
GROUP BY seq_id
"""


def theme_note_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per theme: files, notes, notes per bar, pitch range and mean note length."""
    notes = visible(load_notes(spark, tables_dir))
    per_note = notes.groupBy("theme").agg(
        F.count(F.lit(1)).alias("notes"), F.min("pitch").alias("min_pitch"), F.max("pitch").alias("max_pitch"),
        F.avg(F.col("end") - F.col("start")).alias("mean_note_length"))
    per_file = catalog_of(notes).groupBy("theme").agg(F.count(F.lit(1)).alias("files"), F.sum("bars").alias("_bars"))
    out = per_file.join(per_note, "theme")
    return out.select("theme", "files", "notes", (F.col("notes") / F.col("_bars")).alias("notes_per_bar"),
                      "min_pitch", "max_pitch", "mean_note_length")


THEME_NOTE_PROFILE_SQL = """
WITH n AS (SELECT * FROM notes WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
f AS (SELECT theme, seq_id, max(bar) + 1 AS bars FROM n GROUP BY theme, seq_id)
SELECT n.theme, CAST((SELECT count(*) FROM f WHERE f.theme = n.theme) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS notes,
       count(*) / (SELECT sum(bars) FROM f WHERE f.theme = n.theme) AS notes_per_bar,
       min(pitch) AS min_pitch, max(pitch) AS max_pitch, avg("end" - start) AS mean_note_length
FROM n GROUP BY n.theme
"""


def sample_files(catalog: DataFrame, n: int = 3, seed: int = 0) -> DataFrame:
    """``n`` draws per theme, with replacement, each file equally likely.

    Each draw keeps the file with the smallest seeded hash of (draw, file):
    hashes are independent per draw, so every file is equally likely and
    draws may repeat.  It is a partial aggregation, so no task holds a
    theme's file list.
    """
    draws = catalog.select("theme", "path", "seq_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("draw"))
    h = seeded_hash(seed, [F.col("theme"), F.col("draw"), F.col("seq_id")])
    return draws.groupBy("theme", "draw").agg(F.min_by("path", F.struct(h, F.col("seq_id"))).alias("path"))


def sample_theme_files(spark: SparkSession, tables_dir: str, n: int = 3, seed: int = 0) -> DataFrame:
    """Three files per theme, drawn with replacement, as inputs for a blend."""
    return sample_files(catalog_of(load_notes(spark, tables_dir)), n, seed).select(
        "theme", F.col("draw").cast("int").alias("draw"), "path")


def windows_of(notes: DataFrame, bars: int = WINDOW_BARS) -> DataFrame:
    """Distinct ``bars``-bar windows of each visible sequence, sliding one bar at a time.

    Windows with equal content are kept once, at the smallest first bar.  They are compared by 128 bits that combine a hash
    of each bar's notes with the bar's place in the window, so only the windows that stay gather their notes.  Notes are
    numbered by start, so a later bar never has a smaller ``pos``.
    """
    v = visible(notes)
    sizes = v.groupBy("seq_id").agg((F.max("bar") + 1).alias("_B"))
    played = v.groupBy("seq_id", "theme", "bar").agg(F.array_sort(F.collect_list(F.struct("pos", "pitch"))).alias("_n")).select(
        "seq_id", "theme", "bar", F.transform("_n", lambda n: n["pitch"]).alias("_pitches"))
    first = F.sequence(F.greatest(F.lit(0), F.col("bar") - (bars - 1)), F.least("bar", F.col("_B") - bars))
    placed = played.join(sizes, "seq_id").filter(F.col("_B") >= bars).select(
        "seq_id", "theme", "bar", F.md5(F.array_join("_pitches", ",")).alias("_bar_hash"), F.explode(first).alias("first_bar"))
    halves = [F.bit_xor(F.xxhash64(F.lit(half), F.col("bar") - F.col("first_bar"), "_bar_hash")).alias(f"_hash{half}") for half in (0, 1)]
    kept = placed.groupBy("seq_id", "theme", "first_bar").agg(*halves).groupBy("seq_id", "theme", "_hash0", "_hash1").agg(
        F.min("first_bar").alias("first_bar"))
    inside = kept.select("seq_id", "theme", "first_bar", F.explode(F.sequence("first_bar", F.col("first_bar") + (bars - 1))).alias("bar"))
    gathered = inside.join(played, ["seq_id", "theme", "bar"]).groupBy("seq_id", "theme", "first_bar").agg(
        F.array_sort(F.collect_list(F.struct("bar", "_pitches"))).alias("_bars"))
    pitches = F.flatten(F.transform("_bars", lambda b: b["_pitches"]))
    return gathered.select("seq_id", "theme", F.col("first_bar").cast("int").alias("first_bar"),
                           F.size(pitches).cast("bigint").alias("notes"), pitches.alias("pitches"))


def note_windows_16bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct 16-bar windows of each note sequence, sliding one bar at a time."""
    return windows_of(load_notes(spark, tables_dir))


def medley_of(notes: DataFrame) -> DataFrame:
    """Each theme's sequences end to end in seq_id order, notes shifted by the earlier durations."""
    cat = catalog_of(notes)
    offsets = running_total_before(cat, "theme", "seq_id", "duration", "_offset").select("seq_id", "_offset")
    shifted = visible(notes).join(offsets, "seq_id")
    return shifted.select("theme", "seq_id", "pos", "pitch", (F.col("start") + F.col("_offset")).alias("start"),
                          (F.col("end") + F.col("_offset")).alias("end"))


def theme_medley(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each theme's sequences laid end to end in one timeline."""
    return medley_of(load_notes(spark, tables_dir))


THEME_MEDLEY_SQL = """
WITH n AS (SELECT * FROM notes WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
c AS (SELECT seq_id, first(theme) AS theme, max("end") AS duration FROM n GROUP BY seq_id),
o AS (SELECT seq_id, coalesce(sum(duration) OVER (PARTITION BY theme ORDER BY seq_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS off FROM c)
SELECT n.theme, n.seq_id, n.pos, n.pitch, n.start + o.off AS start, n."end" + o.off AS "end"
FROM n JOIN o ON n.seq_id = o.seq_id
"""


# ---------------------------------------------------------------- latents

def segment_pair(latents: DataFrame, seed: int = 0) -> DataFrame:
    """Two distinct segments per theme (the two smallest seeded hashes), in id order, and a temperature.

    Two partial aggregations: the first pick, then the best among the rest;
    themes with fewer than two segments drop out at the second step.
    """
    h = seeded_hash(seed, [F.col("theme"), F.col("segment_id")])
    hashed = latents.select("theme", "segment_id", h.alias("_h"))
    first = hashed.groupBy("theme").agg(F.min_by("segment_id", F.struct("_h", "segment_id")).alias("_a"))
    rest = hashed.join(first, "theme").filter(F.col("segment_id") != F.col("_a"))
    second = rest.groupBy("theme", "_a").agg(F.min_by("segment_id", F.struct("_h", "segment_id")).alias("_b"))
    temperature = F.lit(0.1) + F.lit(1.5) * unit_draw(seed, [F.col("theme"), F.lit("temperature")])
    return second.select("theme", F.least("_a", "_b").alias("first_segment_id"),
                         F.greatest("_a", "_b").alias("second_segment_id"), temperature.alias("temperature"))


def sample_segment_pair(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Two distinct encoded segments per theme, in index order, and a sampling temperature."""
    return segment_pair(read_table(spark, tables_dir, "segment_latents"), seed)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def slerp_steps(a: Column, b: Column, steps: int) -> Column:
    """Per step s (t = s / (steps - 1)): the spherical interpolation weights (wa, wb) of a and b.

    With w the angle between a and b (cosine clipped to [-1, 1]):
    wa = sin((1 - t) w) / sin w and wb = sin(t w) / sin w, or 1 - t and t
    for parallel or opposite vectors, up to rounding of their cosine.  ``zero`` marks a pair
    where either vector has zero length.
    """
    na, nb = F.sqrt(dot(a, a)), F.sqrt(dot(b, b))
    cosine = F.least(F.greatest(F.try_divide(dot(a, b), na * nb), F.lit(-1.0)), F.lit(1.0))
    w = F.acos(cosine)
    sw = F.when(F.abs(cosine) >= 1 - 1e-12, F.lit(0.0)).otherwise(F.sin(w))
    zero = (na == 0) | (nb == 0)
    out = []
    for s in range(steps):
        t = s / (steps - 1)
        wa = F.when(sw == 0, F.lit(1.0 - t)).otherwise(F.try_divide(F.sin(F.lit(1.0 - t) * w), sw))
        wb = F.when(sw == 0, F.lit(t)).otherwise(F.try_divide(F.sin(F.lit(t) * w), sw))
        out.append(F.struct(F.lit(s).alias("step"), wa.alias("wa"), wb.alias("wb"), zero.alias("zero")))
    return F.array(*out)


def consecutive_pairs(latents: DataFrame) -> DataFrame:
    """Each segment beside the next segment of its theme by segment_id."""
    linked = next_in_order(latents.select("theme", "segment_id", "vector"), "theme", "segment_id", ["vector"])
    return linked.select("theme", F.col("segment_id").alias("first_segment_id"), F.col("vector").alias("a"),
                         F.col("next_segment_id").alias("second_segment_id"), F.col("next_vector").alias("b")
                         ).filter(F.col("second_segment_id").isNotNull())


def interpolate(pairs: DataFrame, steps: int = 3) -> DataFrame:
    """``steps`` evenly spaced points (ends included) on the arc between each pair's vectors a and b.

    The scalar weights of every step are computed once per pair and
    exploded, so the element-wise blend only reads two numbers per step.
    """
    spread = pairs.select("theme", "first_segment_id", "second_segment_id", "a", "b",
                          F.explode(slerp_steps(F.col("a"), F.col("b"), steps)).alias("w"))
    blended = F.zip_with("a", "b", lambda x, y: F.col("w.wa") * x + F.col("w.wb") * y)
    return spread.select("theme", "first_segment_id", "second_segment_id", F.col("w.step").cast("int").alias("step"),
                         F.when(~F.col("w.zero"), blended).alias("vector"))


def latent_interpolation(spark: SparkSession, tables_dir: str, steps: int = 3) -> DataFrame:
    """Evenly spaced points on the arc between consecutive encoded segments of a theme, ends included."""
    return interpolate(consecutive_pairs(read_table(spark, tables_dir, "segment_latents")), steps)


def note_blend(spark: SparkSession, tables_dir: str, steps: int = 3, seed: int = 0) -> DataFrame:
    """Blend two themed excerpts into one timeline of 16-bar segments.

    Per theme: draw three files, cut their distinct 16-bar windows, pick two
    encoded segments and interpolate between them.  Each interpolated point
    is decoded to the closest encoded segment of the theme (cosine
    similarity) and to the window of the drawn files at the same position of
    the blend; the segments are laid end to end, 32 seconds apart.
    """
    latents = read_table(spark, tables_dir, "segment_latents")
    pair = segment_pair(latents, seed)
    ends = pair.join(latents.select("theme", F.col("segment_id").alias("first_segment_id"), F.col("vector").alias("a")),
                     ["theme", "first_segment_id"]).join(
        latents.select("theme", F.col("segment_id").alias("second_segment_id"), F.col("vector").alias("b")),
        ["theme", "second_segment_id"])
    points = interpolate(ends, steps).select("theme", "step", F.col("vector").alias("p"))
    sims = points.join(latents, "theme").select(
        "theme", "step", "segment_id",
        F.try_divide(dot(F.col("p"), F.col("vector")),
                     F.sqrt(dot(F.col("p"), F.col("p")) * dot(F.col("vector"), F.col("vector")))).alias("similarity"))
    decoded = sims.groupBy("theme", "step").agg(
        F.max_by(F.struct("segment_id", "similarity"), F.struct(F.col("similarity"), F.negative("segment_id")))
        .alias("d"))
    notes = load_notes(spark, tables_dir)
    drawn = sample_files(catalog_of(notes), 3, seed).select("theme", "path").distinct()
    windows = windows_of(notes.join(drawn, ["theme", "path"], "left_semi"))
    order = seeded_hash(seed, [F.col("theme"), F.col("seq_id"), F.col("first_bar")])
    picked = windows.select("theme", "seq_id", "first_bar", "pitches", order.alias("_h"))
    # One window per blend step: the step-th smallest seeded hash of the theme's drawn windows.
    ranked = picked.withColumn("step", (F.row_number().over(Window.partitionBy("theme").orderBy("_h", "seq_id",
                                                                                                "first_bar")) - 1))
    chosen = ranked.filter(F.col("step") < steps).drop("_h")
    out = decoded.join(chosen, ["theme", "step"], "left")
    return out.select("theme", F.col("step").cast("int").alias("step"),
                      (F.col("step") * F.lit(SEGMENT_SECONDS)).alias("offset_seconds"),
                      F.col("d.segment_id").alias("segment_id"), F.col("d.similarity").alias("similarity"),
                      "seq_id", "first_bar", "pitches")


def note_blend_timeline(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Per theme, two drawn segments with the music between them, end to end as timed notes.

    The music between is the segment nearest to the midpoint of the drawn ones' encodings.  Each segment is stretched to
    its own 32 seconds; notes that sound past its end are cut there.  Segments without a usable window or encoding are
    never drawn, and themes with fewer than three such segments are left out.
    """
    windows = read_table(spark, tables_dir, "segment_windows").filter(F.col("end") > F.col("start")).select(
        "segment_id", "seq_id", "first_bar", F.col("start").alias("from"), F.col("end").alias("to"))
    latents = read_table(spark, tables_dir, "segment_latents").filter(F.exists("vector", lambda x: x != 0))
    usable = latents.join(windows.select("segment_id"), "segment_id", "left_semi").select("theme", "segment_id", "vector")
    ends = segment_pair(usable, seed)
    for name, vector in (("first_segment_id", "a"), ("second_segment_id", "b")):
        ends = ends.join(usable.select(F.col("segment_id").alias(name), F.col("vector").alias(vector)), name)
    middle = interpolate(ends, 3).filter("step = 1").select("theme", "first_segment_id", "second_segment_id",
                                                            F.col("vector").alias("middle"))
    gap = F.zip_with("vector", "middle", lambda x, y: x - y)
    between = (usable.join(F.broadcast(middle), "theme")  # one row per theme
               .filter("segment_id not in (first_segment_id, second_segment_id)")
               .groupBy("theme", "first_segment_id", "second_segment_id")
               .agg(F.min_by("segment_id", F.struct(dot(gap, gap), "segment_id")).alias("between_id")))
    played = between.select("theme", F.posexplode(F.array("first_segment_id", "between_id", "second_segment_id")).alias(
        "step", "segment_id")).join(windows, "segment_id")
    notes = read_table(spark, tables_dir, "notes").select("seq_id", "pos", "pitch", "bar", "start", "end")
    inside = F.col("bar").between(F.col("first_bar"), F.col("first_bar") + WINDOW_BARS - 1)

    def place(time: str) -> Column:
        share = (F.col(time) - F.col("from")) / (F.col("to") - F.col("from"))
        return (SEGMENT_SECONDS * (F.col("step") + F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))).alias(time)

    return notes.join(played, "seq_id").filter(inside).select("theme", "step", "segment_id", "seq_id", "pos", "pitch",
                                                              place("start"), place("end"))
