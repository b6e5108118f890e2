"""From numbered physical lines to multi-line log entries, with no single-partition step.

Input to every function here is a ``lines`` DataFrame with ``source``, ``line_number`` and
``line``; whole rows may repeat (a shipper that re-sends a batch), and a repeated physical
line counts once.

How entries are assembled at scale
----------------------------------
A continuation line belongs to the latest header before it in the same file.  A running
window over a whole file would put each file on one task, so the lines are cut into
buckets of ``bucket_lines`` consecutive line numbers instead:

1. shuffle lines once by ``(source, bucket)``; inside each bucket a window sorted by line
   number drops repeated copies and carries the latest header forward;
2. a small per-bucket table (one row per bucket) gives the last header of any earlier
   bucket, which fills the lines at the start of a bucket that has not seen a header yet;
3. the pieces are shuffled once more, by ``(source, thread, time bucket)`` of their header,
   and grouped into entries.  Timing windows later partition by exactly these keys, so the
   entries never move again, and a thread that writes a large share of all rows is still
   spread over many tasks (see :mod:`logtiming.operators.timing`).

Each entry's message is built from its sorted pieces, which is the only per-entry state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from logtiming.functions.fields import (
    CONTINUATION,
    ENTRY_FIELDS,
    HEADER,
    MALFORMED,
    header_fields,
    line_kind,
    pieces,
    quote_count,
    raw_message,
    remove_quotes,
)
from logtiming.functions.times import parse_log_ts

DEFAULT_BUCKET_LINES = 100_000
#: Long enough that few entries open a bucket, so that the table linking buckets stays small next to the entries.
DEFAULT_TIME_BUCKET_MS = 600_000

ENTRY_COLUMNS = ["source", "line_number", *ENTRY_FIELDS]


def bucketed_lines(
    lines: DataFrame,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
    time_bucket_ms: int = DEFAULT_TIME_BUCKET_MS,
) -> DataFrame:
    """Lines with ``bucket``, ``kind`` and the header key ``hdr``, hash-partitioned by ``(source, bucket)``.

    ``hdr`` identifies a header for the lines that follow it: a struct ``(entry_line,
    thread, tb, ts, read_at, class_name, class_line)`` where ``tb`` is the header's time
    bucket (entries whose timestamp does not parse get a negative bucket derived from their
    line bucket, which keeps them spread out too).  ``lines`` may carry a ``read_at``
    column (when the shipper read the line).  Re-sent copies are still present;
    :func:`locate_lines` drops them.

    Only the raw columns cross the shuffle; the parsing runs after it, spread over all
    shuffle partitions whatever the layout of the input files.  The line is split once and
    the timestamp parsed once, each as its own column, so the conditional header key does
    not repeat that work.
    """
    read_at = F.col("read_at") if "read_at" in lines.columns else F.lit(None).cast("timestamp")
    shuffled = lines.select(
        "source",
        "line_number",
        "line",
        read_at.alias("read_at"),
        F.floor(F.col("line_number") / F.lit(bucket_lines)).cast("bigint").alias("bucket"),
    ).repartition("source", "bucket")
    # Only "[" lines can be headers; continuation lines (most of a stack trace) are not cut.
    split = shuffled.withColumn("_p", F.when(F.col("line").startswith("["), pieces(F.col("line"))))
    fields = header_fields(p=F.col("_p"))
    kinded = split.select(
        "source",
        "line_number",
        "line",
        "read_at",
        "bucket",
        line_kind(F.col("line")).alias("kind"),
        fields["ts_text"].alias("_ts_text"),
        fields["thread"].alias("_thread"),
        fields["class_name"].alias("_class_name"),
        fields["class_line"].alias("_class_line"),
    )
    timed = kinded.withColumn(
        "_ts", F.when(F.col("kind") == HEADER, parse_log_ts(F.col("_ts_text")))
    )
    tb = F.when(
        F.col("_ts").isNotNull(), F.floor(F.unix_millis("_ts") / F.lit(time_bucket_ms)).cast("bigint")
    ).otherwise(F.lit(-1) - F.col("bucket"))
    key = F.struct(
        F.col("line_number").alias("entry_line"),
        F.col("_thread").alias("thread"),
        tb.alias("tb"),
        F.col("_ts").alias("ts"),
        F.col("read_at").alias("read_at"),
        F.col("_class_name").alias("class_name"),
        F.col("_class_line").alias("class_line"),
    )
    return timed.select(
        "source",
        "line_number",
        "line",
        "read_at",
        "bucket",
        "kind",
        F.when(F.col("kind") == HEADER, key).alias("hdr"),
    )


def locate_lines(base: DataFrame, count_malformed: bool = False) -> DataFrame:
    """Distinct physical lines with their kind and the header that owns them.

    ``base`` comes from :func:`bucketed_lines` (persist it when it feeds several jobs).
    Columns: ``source, line_number, line, kind, owner`` where ``owner`` is the ``hdr`` key
    (see :func:`bucketed_lines`) of the latest header at or before the line (null for lines
    before a file's first header).  With ``count_malformed`` a ``malformed_seen``
    column counts the malformed lines at or before each line in its file.
    """
    in_bucket = Window.partitionBy("source", "bucket").orderBy("line_number")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_malformed = (F.col("kind") == MALFORMED).cast("long")

    distinct = base.withColumn("prev_line", F.lag("line_number").over(in_bucket)).where(
        F.col("prev_line").isNull() | (F.col("prev_line") != F.col("line_number"))
    )
    located = distinct.withColumn("owner_here", F.max("hdr").over(running))
    if count_malformed:
        located = located.withColumn("malformed_here", F.sum(is_malformed).over(running))

    # One row per bucket, every bucket included (a bucket may hold only continuation lines):
    # its last header and (optionally) how many malformed lines it has.
    bucket_aggs = [F.max("hdr").alias("last_hdr")]
    if count_malformed:
        bucket_aggs.append(
            F.count_distinct(F.when(F.col("kind") == MALFORMED, F.col("line_number"))).alias("bucket_malformed")
        )
    marks = base.where(F.col("kind") != CONTINUATION).groupBy("source", "bucket").agg(*bucket_aggs)
    per_bucket = base.select("source", "bucket").distinct().join(marks, ["source", "bucket"], "left")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.max("last_hdr").over(earlier).alias("carry_hdr")]
    if count_malformed:
        carry_cols.append(F.coalesce(F.sum("bucket_malformed").over(earlier), F.lit(0)).alias("carry_malformed"))
    carry = per_bucket.select("source", "bucket", *carry_cols)

    joined = located.join(carry, ["source", "bucket"], "left")
    out = [
        "source",
        "line_number",
        "line",
        "kind",
        F.coalesce(F.col("owner_here"), F.col("carry_hdr")).alias("owner"),
    ]
    if count_malformed:
        out.append((F.col("malformed_here") + F.coalesce(F.col("carry_malformed"), F.lit(0))).alias("malformed_seen"))
    return joined.select(*out)


def bucket_first_times(base: DataFrame) -> DataFrame:
    """``source, thread, tb, first``: the earliest entry of each time bucket of each thread.

    ``first`` is a struct ``(ts, line_number, class_name, class_line)``.  The timing window
    runs per time bucket; this small table (one row per non-empty bucket of a thread) links
    each bucket to the next.
    """
    first = F.struct(
        F.col("hdr.ts").alias("ts"),
        F.col("hdr.entry_line").alias("line_number"),
        F.col("hdr.class_name").alias("class_name"),
        F.col("hdr.class_line").alias("class_line"),
    )
    return (
        base.where(F.col("hdr.ts").isNotNull())
        .groupBy(
            "source",
            F.col("hdr.thread").alias("thread"),
            F.col("hdr.tb").alias("tb"),
        )
        .agg(F.min(first).alias("first"))
    )


def _assemble(located: DataFrame, compat: bool) -> DataFrame:
    """Group owned lines into entries; see :func:`assemble_entries`."""
    kinds = [HEADER, CONTINUATION, MALFORMED] if compat else [HEADER, CONTINUATION]
    piece = F.when(F.col("kind") == HEADER, F.col("line")).otherwise(remove_quotes(F.col("line")))
    quotes = F.when(F.col("kind") == HEADER, F.lit(0)).otherwise(quote_count(F.col("line")))
    piece_fields = [
        F.col("line_number").alias("n"),
        F.col("kind").alias("k"),
        piece.alias("text"),
        quotes.alias("q"),
    ]
    if compat:
        piece_fields.append(F.col("malformed_seen").alias("m"))
    keyed = (
        located.where(F.col("owner").isNotNull() & F.col("kind").isin(kinds))
        .select(
            "source",
            F.col("owner.thread").alias("thread"),
            F.col("owner.tb").alias("tb"),
            F.col("owner.entry_line").alias("line_number"),
            F.col("owner.ts").alias("ts"),
            F.col("owner.read_at").alias("read_at"),
            F.struct(*piece_fields).alias("piece"),
        )
        .repartition("source", "thread", "tb")
    )
    grouped = keyed.groupBy("source", "thread", "tb", "line_number", "ts", "read_at").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )
    grouped = grouped.withColumn("_p", pieces(F.element_at("pieces", 1)["text"]))
    fields = header_fields(p=F.col("_p"))
    rest = F.slice("pieces", 2, F.size("pieces"))
    field_cols = [fields[name].alias(name) for name in ENTRY_FIELDS if name not in ("thread", "message")]
    if not compat:
        quotes = quote_count(raw_message(p=F.col("_p"))) + F.aggregate(rest, F.lit(0), lambda acc, x: acc + x["q"])
        continuation = F.transform(rest, lambda x: x["text"])
        message = F.when(
            F.size("pieces") > 1, F.concat(fields["message"], F.lit("\n"), F.array_join(continuation, "\n"))
        ).otherwise(fields["message"])
        return grouped.select(
            "source",
            "line_number",
            "thread",
            "tb",
            "ts",
            "read_at",
            *field_cols,
            message.alias("message"),
            quotes.cast("bigint").alias("quotes_removed"),
        )
    # Legacy form: every malformed line emits another copy of the pending entry.
    base_seen = F.element_at("pieces", 1)["m"]
    malformed_count = F.size(F.filter(rest, lambda x: x["k"] == MALFORMED))
    with_copies = grouped.select(
        "*",
        base_seen.alias("base_seen"),
        F.explode(F.sequence(F.lit(0), malformed_count)).alias("copy"),
    )
    upto = F.filter(
        F.slice("pieces", 2, F.size("pieces")),
        lambda x: (x["k"] == CONTINUATION) & ((x["m"] - F.col("base_seen")) <= F.col("copy")),
    )
    message = F.when(
        F.size(upto) > 0, F.concat(fields["message"], F.lit("\n"), F.array_join(F.transform(upto, lambda x: x["text"]), "\n"))
    ).otherwise(fields["message"])
    return with_copies.select(
        "source",
        "line_number",
        "thread",
        "tb",
        "ts",
        "read_at",
        *field_cols,
        message.alias("message"),
        F.col("copy").cast("int").alias("copy"),
    )


class ParsedLogs:
    """One parse of a lines table, shared by every view a job derives from it.

    The bucketed lines are persisted once, so the entries, the rejected lines and the two
    small linking tables all come from a single scan and a single shuffle of the text.
    Call :meth:`release` when the job's outputs are written.
    """

    def __init__(
        self,
        lines: DataFrame,
        bucket_lines: int = DEFAULT_BUCKET_LINES,
        time_bucket_ms: int = DEFAULT_TIME_BUCKET_MS,
        compat: bool = False,
        persist: bool = True,
    ) -> None:
        self.compat = compat
        self.base = bucketed_lines(lines, bucket_lines, time_bucket_ms)
        if persist:
            self.base = self.base.persist(StorageLevel.MEMORY_AND_DISK)
        self.located = locate_lines(self.base, count_malformed=compat)
        self.entries = _assemble(self.located, compat)
        self.firsts = bucket_first_times(self.base)
        self._timed: DataFrame | None = None

    def timed(self, persist: bool = False) -> DataFrame:
        """Entries with ``next`` (the successor's struct), ``next_ts`` and ``time_diff_ms``.

        With ``persist`` the timed entries are kept for jobs that read them more than once.
        """
        from logtiming.operators.timing import with_thread_gaps

        if self._timed is None:
            self._timed = with_thread_gaps(self.entries, self.firsts, self.compat)
        if persist and not self._timed.is_cached:
            self._timed = self._timed.persist(StorageLevel.MEMORY_AND_DISK)
        return self._timed

    def release(self) -> None:
        if self._timed is not None and self._timed.is_cached:
            self._timed.unpersist()
        if self.base.is_cached:
            self.base.unpersist()


def assembled(
    lines: DataFrame,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
    time_bucket_ms: int = DEFAULT_TIME_BUCKET_MS,
    compat: bool = False,
) -> DataFrame:
    """Entries with the internal columns ``tb`` and ``ts`` used by the timing operators.

    The result is hash-partitioned by ``(source, thread, tb)``.
    """
    return ParsedLogs(lines, bucket_lines, time_bucket_ms, compat).entries


def assemble_entries(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """One row per header line: its nine fields, with continuation lines joined to the message.

    Continuation lines up to the file's next header are appended in line order, each after a
    line feed and with double quotes removed; a blank continuation adds a bare line feed.
    Malformed ``[`` lines neither end an entry nor join it.  Lines before a file's first
    header belong to no entry.
    """
    return assembled(lines, bucket_lines).select(*ENTRY_COLUMNS)


def assemble_entries_compat(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Entries in the legacy form, as a sequential parser that emits on every ``[`` line yields them.

    Such a parser emits the pending entry on every ``[`` line, so an entry followed by *m*
    malformed lines appears *m* + 1 times; copy *k* holds the continuations seen before its
    (*k* + 1)-th malformed line and the last copy holds all of them.
    """
    return assembled(lines, bucket_lines, compat=True).select(*ENTRY_COLUMNS, "copy")
