"""The snapshot catalogue: which extracts a folder holds, and the newest one.

Extracts are versioned by a timestamp in the name, never by modification
time. A folder listing (from :func:`list_folder`, or a listing table with
``path``, ``is_dir``, ``size_bytes``, ``modified_at``) is matched against the
name pattern with Spark expressions; only the chosen path reaches the driver.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.config import EXTRACT_NAME_PATTERN

_STAMP_ERROR = "impossible extract stamp"


def _digits(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).cast("int")


def stamp(path: Column | str, pattern: str = EXTRACT_NAME_PATTERN) -> Column:
    """The name's YYYYMMDD and HHMMSS groups as a timestamp without zone, or null."""
    path = F.col(path) if isinstance(path, str) else path
    d = F.regexp_extract(path, pattern, 1)
    t = F.regexp_extract(path, pattern, 2)
    return F.try_make_timestamp_ntz(
        _digits(d, 1, 4), _digits(d, 5, 2), _digits(d, 7, 2),
        _digits(t, 1, 2), _digits(t, 3, 2), _digits(t, 5, 2).cast("decimal(8,6)"),
    )


def possible_stamp(path: Column | str, pattern: str = EXTRACT_NAME_PATTERN) -> Column:
    """True for an extract name with a real date and time; any other fails the job."""
    name = F.col(path) if isinstance(path, str) else path
    return F.when(stamp(name, pattern).isNotNull(), True).otherwise(
        F.raise_error(F.concat(F.lit(f"{_STAMP_ERROR}: "), name)).cast("boolean"))


def catalog(listing: DataFrame, pattern: str = EXTRACT_NAME_PATTERN, include_dirs: bool = False) -> DataFrame:
    """Qualifying extracts of a listing: ``path``, ``file_name``, ``snapshot_ts``, ``size_bytes``.

    An entry qualifies when its whole path matches the pattern (case-sensitive;
    a path with ``/`` lies in a sub-folder and never matches) and it is not a
    directory. ``include_dirs`` also admits directories, the form in which
    Spark writes an extract (a folder of part files). A qualifying name whose
    stamp is not a real date and time fails the job, whatever is asked of the result.
    """
    entries = listing.where(F.col("path").rlike(pattern))
    if not include_dirs:
        entries = entries.where(~F.col("is_dir"))
    ts = stamp("path", pattern)
    return entries.where(possible_stamp("path", pattern)).select(
        F.col("path"),
        F.col("path").alias("file_name"),
        ts.cast("timestamp_ntz").alias("snapshot_ts"),
        F.col("size_bytes"),
    )


def latest(listing: DataFrame, pattern: str = EXTRACT_NAME_PATTERN, include_dirs: bool = False) -> DataFrame:
    """The qualifying extract with the greatest stamp, as one row (no row if none qualify)."""
    chosen = catalog(listing, pattern, include_dirs).agg(
        F.max_by(F.struct("path", "snapshot_ts", "size_bytes"), "snapshot_ts").alias("chosen")
    )
    return chosen.where(F.col("chosen").isNotNull()).select("chosen.*")


def choose_latest(
    listing: DataFrame, pattern: str = EXTRACT_NAME_PATTERN, include_dirs: bool = False
) -> tuple[str, object, int]:
    """(path, stamp, size) of the newest extract.

    Raises ``FileNotFoundError`` when no extract qualifies, and ``ValueError``
    when a qualifying name carries an impossible stamp or the newest extract
    is empty; an empty newest extract never falls back to an older one.
    """
    try:
        rows = latest(listing, pattern, include_dirs).collect()
    except PySparkException as exc:
        if _STAMP_ERROR in str(exc):
            raise ValueError(f"Rename or remove the extract whose name holds no real date and time: {exc}") from exc
        raise
    if not rows:
        raise FileNotFoundError(f"The listing has no extract; names must match {pattern}")
    path, ts, size = rows[0]["path"], rows[0]["snapshot_ts"], rows[0]["size_bytes"]
    if not size:
        raise ValueError(f"Newest extract {path} is empty")
    return path, ts, size


def _relative(uri: str, root: str) -> str:
    path = unquote(urlparse(uri).path)
    return path[len(root):].lstrip("/") if path.startswith(root) else path


def list_folder(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """List a folder's top-level entries: ``path``, ``is_dir``, ``size_bytes``, ``modified_at``.

    Only entries whose names match ``name_glob`` are listed, and only those
    are descended into: files below a matching sub-folder are not entries of
    their own, the sub-folder is one directory entry whose size is that of
    its files. Spark's file index does the listing, so any Hadoop file system
    works, and file contents are not read. The result is metadata with one
    row per listed file; a folder with no matching entry gives no rows.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place)
    root = unquote(full.toUri().getRawPath()).rstrip("/")
    schema = "path string, is_dir boolean, size_bytes bigint, modified_at timestamp"
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{folder.rstrip('/')}/{name_glob}")
        )
        listed = files.inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    sizes = {
        _relative(r["path"], root): (r["length"], r["modificationTime"])
        for r in files.select("path", "length", "modificationTime").collect()
    }
    entries: dict[str, list] = {}
    # Zero-byte files yield no binaryFile row, but the file index lists them.
    for uri in listed:
        rel = _relative(uri, root)
        length, mtime = sizes.get(rel, (0, None))
        top, _, rest = rel.partition("/")
        entry = entries.setdefault(top, [bool(rest), 0, mtime])
        entry[1] += length
        if mtime is not None and (entry[2] is None or mtime > entry[2]):
            entry[2] = mtime
    rows = [(p, d, s, m) for p, (d, s, m) in sorted(entries.items())]
    return spark.createDataFrame(rows, schema)
