"""Opening the raw files that uploads name, and only those.

An upload names an entry of a container (a Hadoop SequenceFile at ``path``, keyed by
``seq_key``) or a whole file (``path``, with ``file_name`` its base name). The distinct files
of the wanted uploads are looked up in their folders, each is opened once however many uploads
it serves, and its lines are parsed where it is read. So file contents are never shuffled, only
the measurements in them. The list of files, not of uploads, is held by the driver, as in any
scan of files.

Most raw files are small, so a task reads many of them. Large containers are split over several tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsledger.functions.json import whole_object
from obsledger.operators import staleness as st

#: Payload bytes as text. Garbage becomes U+FFFD instead of failing the task.
TEXT = "make_valid_utf8(CAST(content AS STRING))"

MEASUREMENT = "time timestamp, sip string, dip string, port long, ok boolean, rtt_ms double"

#: A container of more bytes is split over tasks. A task reads about as many bytes, or this many files.
LARGE, FILES_PER_TASK = 32 << 20, 1000

_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def loadable_uploads(uploads: DataFrame, actions: DataFrame) -> DataFrame:
    """Complete uploads that the log admitted and that aren't marked invalid."""
    valid = st.upload_state(actions).filter("valid").select("upload_id")
    return uploads.filter("complete").join(valid, "upload_id", "left_semi")


def locate(uploads: DataFrame) -> DataFrame:
    """Where each upload's bytes lie: upload_id, ``file`` (with its file system), ``entry_key``.

    An upload of a whole file whose ``file_name`` isn't the base name of its path has no file.
    """
    spark = uploads.sparkSession
    named = uploads.selectExpr("upload_id", "seq_key AS entry_key", "regexp_extract(path, '^(.*/)[^/]*$', 1) AS _folder",
                               "substring_index(path, '/', -1) AS _name", "file_name")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = []
    for row in named.select("_folder").distinct().filter("_folder <> ''").collect():
        path = jvm.org.apache.hadoop.fs.Path(row["_folder"])
        folders.append((row["_folder"], path.getFileSystem(conf).makeQualified(path).toString().rstrip("/") + "/"))
    full = spark.createDataFrame(folders, "_folder string, _full string")
    return named.join(F.broadcast(full), "_folder", "left").selectExpr(
        "upload_id", "CASE WHEN entry_key IS NOT NULL OR file_name = _name THEN concat(_full, _name) END AS file", "entry_key")


def existing_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """All files in the folders of ``files`` (a column ``file``): folder, file, length and the columns of ``files``, null for others.

    Folders are listed, nothing is opened.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = "regexp_extract(file, '^(.*/)[^/]*$', 1) AS folder"
    folders = []
    for row in files.selectExpr(folder).filter("folder <> ''").distinct().collect():
        path = jvm.org.apache.hadoop.fs.Path(row["folder"])
        if path.getFileSystem(conf).exists(path):
            folders.append(_without_patterns(row["folder"]))
    if not folders:
        return files.selectExpr(folder, "CAST(0 AS LONG) AS length", "*").filter(F.lit(False))
    there = spark.read.format("binaryFile").load(folders).select(F.col("path").alias("file"), "length")
    return there.coalesce(4 * spark.sparkContext.defaultParallelism).join(files, "file", "left").selectExpr(folder, "*")


def _without_patterns(path: str) -> str:
    return "".join("\\" + c if c in "\\*?[]{}" else c for c in path)


def open_containers(spark: SparkSession, files: list[str]) -> DataFrame:
    """Entries of SequenceFiles: file, entry_key, content. A large container is read by several tasks."""
    escape = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.escapeString
    hadoop = "org.apache.hadoop."
    entries = spark.sparkContext.newAPIHadoopRDD(
        f"{hadoop}mapreduce.lib.input.SequenceFileInputFormat", f"{hadoop}io.Text", f"{hadoop}io.BytesWritable",
        conf={"mapreduce.input.fileinputformat.inputdir": ",".join(escape(_without_patterns(f)) for f in files)})
    return spark.createDataFrame(entries, "entry_key string, content binary", verifySchema=False) \
        .select(F.input_file_name().alias("file"), "entry_key", "content")


def entries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of whole SequenceFiles (file, content) as file, entry_key, content.

    A compressed container, or one of other types than Text and BytesWritable, gives one row without key and content.
    """
    def text(data: memoryview, at: int) -> tuple[bytes, int]:
        """A text after its length: one byte, or a byte that tells how many bytes the length has."""
        n = data[at]
        size = 256 - 112 - n if 128 <= n < 144 else 0
        if size:
            n = int.from_bytes(data[at + 1:at + 1 + size], "big")
        return bytes(data[at + 1 + size:at + 1 + size + n]), at + 1 + size + n

    def entries(data: memoryview) -> Iterator[tuple[str | None, memoryview | None]]:
        if not len(data):
            return
        plain = bytes(data[:4]) == b"SEQ\x06"
        key_type, at = text(data, 4) if plain else (b"", 0)
        value_type, at = text(data, at) if plain else (b"", 0)
        if (key_type, value_type) != (b"org.apache.hadoop.io.Text", b"org.apache.hadoop.io.BytesWritable") or any(data[at:at + 2]):
            yield None, None
            return
        n_notes, at = int.from_bytes(data[at + 2:at + 6], "big"), at + 6
        for _ in range(2 * n_notes):
            _, at = text(data, at)
        at += 16  # the mark that now and then stands between entries, after a length of -1
        while at < len(data):
            size = int.from_bytes(data[at:at + 4], "big", signed=True)
            if size == -1:
                at += 20
                continue
            key_size = int.from_bytes(data[at + 4:at + 8], "big")
            value = at + 8 + key_size
            if at + 8 + size > len(data):
                raise EOFError("a container ends within an entry")
            yield text(data, at + 8)[0].decode(errors="replace"), data[value + 4:at + 8 + size]
            at += 8 + size

    for batch in batches:
        for file, content in zip(batch["file"], batch["content"], strict=True):
            found = list(entries(memoryview(content.as_buffer()).cast("B")))
            yield pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(found), pa.string()), pa.array([k for k, _ in found], pa.string()),
                                              pa.array([v for _, v in found], pa.binary())], ["file", "entry_key", "content"])


# Executors need no installed copy of the library to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_files(spark: SparkSession, folders: list[str], unwanted: list[str], n_tasks: int) -> DataFrame:
    """Whole files in ``folders``, in few tasks: file, content. Those in ``unwanted`` aren't opened."""
    files = spark.read.format("binaryFile").load([_without_patterns(f) for f in folders])
    if unwanted:
        files = files.filter(~F.col("_metadata.file_path").isin(unwanted))
    return files.select(F.col("path").alias("file"), "content").coalesce(n_tasks)


def open_named(spark: SparkSession, located: DataFrame) -> list[DataFrame]:
    """Contents of all files that ``located`` uploads name and that exist, each opened once: file, entry_key, content.

    Small containers that only Hadoop's reader can unpack give one row without content.
    """
    files = located.filter("file IS NOT NULL").groupBy("file").agg(
        F.expr("bool_or(entry_key IS NOT NULL) AS container"), F.expr("bool_or(entry_key IS NULL) AS whole"))
    found = existing_files(spark, files).checkpoint()
    parts = []
    for kind, small in (("container", f"length <= {LARGE}"), ("whole", "true")):
        wanted = f"coalesce({kind}, false) AND {small}"
        folders = found.groupBy("folder").agg(F.expr(f"count_if({wanted})").alias("n"), F.expr(f"sum(length) FILTER (WHERE {wanted})").alias("size")) \
            .filter("n > 0").collect()
        if folders:
            names = [r["folder"] for r in folders]
            unwanted = [r["file"] for r in found.filter(F.col("folder").isin(names) & ~F.expr(wanted)).select("file").collect()]
            n_tasks = max(spark.sparkContext.defaultParallelism, sum(r["n"] for r in folders) // FILES_PER_TASK, sum(r["size"] for r in folders) // LARGE)
            opened = open_files(spark, names, unwanted, n_tasks)
            parts.append(opened.mapInArrow(entries_of, "file string, entry_key string, content binary") if kind == "container"
                         else opened.selectExpr("file", "CAST(NULL AS STRING) AS entry_key", "content"))
    large = [r["file"] for r in found.filter(f"container AND length > {LARGE}").select("file").collect()]
    return [*parts, open_containers(spark, large)] if large else parts


def probe_record(line: str) -> str:
    """SQL text for the parts of a line that is a JSON object, as a struct of MEASUREMENT. Null for other lines.

    A part is null where it is missing or of another type. Times are ISO, UTC unless they name another zone.
    """
    def part(name: str, wanted: str, type_: str) -> str:
        kind = f"schema_of_variant(try_variant_get(v, '$.{name}', 'variant'))"
        return f"CASE WHEN {kind} {wanted} THEN try_variant_get(v, '$.{name}', '{type_}') END"

    text = "= 'STRING'"
    parsed = f"CASE WHEN {whole_object(line)} THEN try_parse_json({line}) END"
    record = (f"named_struct('time', {_time(part('time', text, 'string'))}, 'sip', {part('sip', text, 'string')}, "
              f"'dip', {part('dip', text, 'string')}, 'port', {part('port', "= 'BIGINT'", 'bigint')}, "
              f"'ok', {part('ok', "= 'BOOLEAN'", 'boolean')}, "
              f"'rtt_ms', {part('rtt_ms', "RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)'", 'double')})")
    return f"transform(array({parsed}), v -> CASE WHEN v IS NOT NULL THEN {record} END)[0]"


def _time(text: str) -> str:
    """A time with a date; a clock time alone would be taken as one of today."""
    return f"CASE WHEN {text} RLIKE '^ *[0-9]{{4}}-' THEN try_to_timestamp({text}) END"


def measurement(line: str, ok_of_times: str = "CAST(NULL AS BOOLEAN)") -> Column:
    """A line as a struct of MEASUREMENT, null if it holds none.

    A measurement is a JSON object with texts ``time``, ``sip`` and ``dip``, or four fields ``time,sip,dip,rtt_ms``.
    The latter have ``ok_of_times`` as their ``ok``.
    """
    cells = (f"named_struct('time', {_time('c[0]')}, 'sip', c[1], 'dip', c[2], 'port', CAST(NULL AS BIGINT), "
             f"'ok', {ok_of_times}, 'rtt_ms', try_cast(c[3] AS DOUBLE))")
    csv = f"transform(array(split({line}, ',')), c -> CASE WHEN size(c) = 4 AND c[3] RLIKE '{_NUMBER}' THEN {cells} END)[0]"
    return F.expr(f"transform(array(CASE WHEN ltrim({line}) LIKE '{{%' THEN {probe_record(line)} ELSE {csv} END), "
                  "m -> CASE WHEN m.time IS NOT NULL AND m.sip IS NOT NULL AND m.dip IS NOT NULL THEN m END)[0]")


def probe_lines(uploads: DataFrame, payloads: DataFrame, parse: Callable[[str], Column] = lambda line: F.expr(probe_record(line))) -> DataFrame:
    """The columns of ``uploads``, line_no (from 1) and ``m``, what ``parse`` makes of each payload line of theirs.

    By default ``m`` holds the parts of a JSON object. Lines that give null are left out.
    """
    named = (uploads["path"] == payloads["path"]) & uploads["seq_key"].eqNullSafe(payloads["entry_key"])
    return uploads.join(payloads.select("path", "entry_key", "content"), named) \
        .select(uploads["*"], F.expr(f"posexplode(split({TEXT}, '\\n')) AS (line_no, line)")) \
        .withColumns({"m": parse("line"), "line_no": F.col("line_no") + F.lit(1).cast("long")}).drop("line").filter("m IS NOT NULL")


def parse_contents(contents: DataFrame) -> DataFrame:
    """file, entry_key, line_no (from 1) and the parts of every measurement.

    Each opened file or entry also gives a row with line_no 0, so that those without measurements are known to exist.
    Without content it is -1.
    """
    lines = contents.selectExpr("file", "entry_key", "content IS NULL AS _packed",
                                f"posexplode(coalesce(concat(array(''), split({TEXT}, '\\n')), array(''))) AS (line_no, line)")
    return lines.select("file", "entry_key", F.expr("CAST(line_no - CAST(_packed AS INT) AS LONG) AS line_no"), measurement("line").alias("m")) \
        .filter("line_no <= 0 OR m IS NOT NULL").select("file", "entry_key", "line_no", "m.*")


def extract_measurements(uploads: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every measurement in the files that ``uploads`` name, and the uploads whose file or entry is missing.

    The first result has upload_id, line_no and the parts of a measurement, repeated for each upload
    that names the same bytes. The second has upload_id, path, seq_key. The parsed lines are written below
    ``folder``, a new folder that the whole cluster can reach, so no file is opened again.
    """
    spark = uploads.sparkSession
    located = locate(uploads).checkpoint()
    target, schema = f"{folder}/measurements", f"file string, entry_key string, line_no long, {MEASUREMENT}"
    parts = open_named(spark, located)
    for contents in parts:
        parse_contents(contents).write.mode("append").parquet(target)
    parsed = spark.read.schema(schema).parquet(target) if parts else spark.createDataFrame([], schema)
    packed = [r["file"] for r in parsed.filter("line_no < 0").select("file").collect()]
    if packed:
        parse_contents(open_containers(spark, packed)).write.mode("append").parquet(target)
        parsed = spark.read.schema(schema).parquet(target)
    same = (located["file"] == parsed["file"]) & located["entry_key"].eqNullSafe(parsed["entry_key"])
    found = parsed.filter("line_no > 0").join(located, same) \
        .select("upload_id", "line_no", "time", "sip", "dip", "port", "ok", "rtt_ms")
    missing = located.join(parsed.filter("line_no = 0"), same, "left_anti").select("upload_id")
    return found, uploads.join(missing, "upload_id", "left_semi").select("upload_id", "path", "seq_key")
