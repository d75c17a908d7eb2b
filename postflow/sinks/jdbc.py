"""SQL tables over JDBC: batch appends and exactly-once stream delivery.

Rows are always written by the executors through Spark's JDBC writer, in
batches over a bounded number of connections.  Exactly-once delivery adds
a small ledger of delivered (query, batch) ids: each micro-batch is first
written to a staging table, then moved into the target and recorded in the
ledger in one database transaction.  A batch that Spark replays after a
crash is found in the ledger and skipped; a crash before the transaction
leaves only the staging table, which the replay overwrites.

Without an explicit URL, a local session uses an embedded in-memory Derby
database that lives inside the Spark JVM.  It opens no port and is visible
only to that process, so it serves tests and single-machine runs; a cluster
must be given a real database URL.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..session import is_local
from .dialects import Dialect, dialect_of

URL_CONF = "spark.postflow.jdbc.url"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
LEDGER_TABLE = "POSTFLOW_DELIVERED_BATCHES"


@dataclass(frozen=True)
class JdbcTable:
    """A table in a SQL database and how to reach it."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    batch_size: int = 1000

    @property
    def dialect(self) -> Dialect:
        return dialect_of(self.url)

    def props(self) -> dict[str, str]:
        p = self.dialect.properties | self.properties
        if self.url.startswith("jdbc:derby:"):
            p.setdefault("driver", DERBY_DRIVER)
        return p

    def staging(self) -> JdbcTable:
        """The table that a batch is written to before it is moved here."""
        quote = self.dialect.quote
        quoted = self.table.endswith(quote)
        return self.with_table(f"{self.table[:-1]}_STAGE{quote}" if quoted else f"{self.table}_STAGE")

    def with_table(self, table: str) -> JdbcTable:
        return JdbcTable(self.url, table, self.properties, self.num_partitions, self.batch_size)


def default_url(spark: SparkSession, database: str | None = None) -> str:
    """The configured database, or a fresh embedded Derby database on a local session."""
    url = spark.conf.get(URL_CONF, None)
    if url:
        return url
    if not is_local(spark):
        raise RuntimeError(f"set {URL_CONF} to the JDBC URL of the target database")
    name = database or f"postflow_{uuid.uuid4().hex[:12]}"
    return f"jdbc:derby:memory:{name};create=true"


def append(df: DataFrame, target: JdbcTable) -> None:
    """Append the rows to the table, creating it with matching columns when absent.

    Rows already in the table stay as they are; nothing is updated or deleted.
    """
    with Connection(df.sparkSession, target) as c:
        c.create_absent(target.table, df)
    (
        df.write.mode("append")
        .option("batchsize", str(target.batch_size))
        .option("numPartitions", str(target.num_partitions))
        .jdbc(target.url, target.table, properties=target.props())
    )


def overwrite(df: DataFrame, target: JdbcTable) -> None:
    """Replace the table's rows, over a bounded number of connections."""
    writer = df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(target.batch_size))
    writer.option("numPartitions", str(target.num_partitions)).jdbc(target.url, target.table, properties=target.props())


def read(spark: SparkSession, target: JdbcTable, partition_column: str | None = None) -> DataFrame:
    """The table's current content.

    With ``partition_column`` (a numeric column) the table is read over
    ``target.num_partitions`` connections, each taking one range of the
    column's values; otherwise one connection reads it all.  Predicates are
    evaluated by Spark, since some databases cannot compare the large text
    columns Spark creates for strings.
    """
    props = target.props()
    props.setdefault("pushDownPredicate", "false")
    if partition_column is None:
        return spark.read.jdbc(target.url, target.table, properties=props)
    with Connection(spark, target) as c:
        lo, hi = c.bounds(target.table, partition_column)
    if lo is None:
        return spark.read.jdbc(target.url, target.table, properties=props)
    return spark.read.jdbc(
        target.url,
        target.table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=target.num_partitions,
        properties=props,
    )


class Connection:
    """A JDBC connection opened on the Spark driver for DDL and short transactions."""

    def __init__(self, spark: SparkSession, target: JdbcTable):
        self.dialect = target.dialect
        jvm = spark.sparkContext._jvm
        props = target.props()
        driver = props.get("driver")
        if driver:
            jvm.java.lang.Class.forName(driver)
        jprops = jvm.java.util.Properties()
        for k, v in props.items():
            jprops.setProperty(k, v)
        self.conn = jvm.java.sql.DriverManager.getConnection(target.url, jprops)

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.conn.close()

    def table_exists(self, name: str) -> bool:
        """Whether the connection's own database has the table, however the database folds the case of names."""
        plain = name.strip(self.dialect.quote)
        tables = self.conn.getMetaData().getTables(self.conn.getCatalog() or None, None, "%", None)
        try:
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == plain.lower():
                    return True
        finally:
            tables.close()
        return False

    def create_absent(self, table: str, like: DataFrame) -> None:
        if not self.table_exists(table):
            self.execute(self.dialect.create_table(table, like.schema))

    def bounds(self, table: str, column: str) -> tuple[int | None, int | None]:
        st = self.conn.createStatement()
        try:
            rs = st.executeQuery(self.dialect.bounds(table, column))
            try:
                rs.next()
                lo, hi = rs.getLong(1), rs.getLong(2)
                return (None, None) if rs.wasNull() else (lo, hi)
            finally:
                rs.close()
        finally:
            st.close()

    def execute(self, sql: str) -> None:
        st = self.conn.createStatement()
        try:
            st.execute(sql)
        finally:
            st.close()

    def ledger_has(self, query_key: str, batch_id: int) -> bool:
        st = self.conn.prepareStatement(self.dialect.find_batch(LEDGER_TABLE))
        try:
            st.setString(1, query_key)
            st.setLong(2, batch_id)
            rs = st.executeQuery()
            try:
                return bool(rs.next())
            finally:
                rs.close()
        finally:
            st.close()

    def record(self, query_key: str, batch_id: int) -> None:
        st = self.conn.prepareStatement(self.dialect.record_batch(LEDGER_TABLE))
        try:
            st.setString(1, query_key)
            st.setLong(2, batch_id)
            st.executeUpdate()
        finally:
            st.close()

    def run_and_record(self, statements: list[str], query_key: str, batch_id: int) -> None:
        """Run the statements and note the batch as delivered, in one transaction."""
        self.conn.setAutoCommit(False)
        try:
            for statement in statements:
                self.execute(statement)
            self.record(query_key, batch_id)
            self.conn.commit()
        except Exception:
            self.conn.rollback()
            raise
        finally:
            self.conn.setAutoCommit(True)


def stream_key(spark: SparkSession, name: str) -> str:
    """The ledger key of the running stream: two streams that share a table never share a key.

    Spark keeps a stream's id in its checkpoint, so a restart has the same key.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}:{query}" if query else name


def run_only(batch: DataFrame) -> None:
    """Run a replayed batch without delivering it: Spark expects its state to be committed."""
    batch.write.format("noop").mode("overwrite").save()


class ExactlyOnceDelivery:
    """A ``foreachBatch`` function that delivers every micro-batch exactly once.

    ``query_key`` names the stream in the ledger; it must stay the same across
    restarts of one stream (its checkpoint) and differ between streams.  An
    empty micro-batch (such as the one Spark runs to advance a watermark)
    only costs a ledger lookup.
    """

    def __init__(self, target: JdbcTable, query_key: str):
        self.target = target
        self.query_key = query_key
        self.stage = target.staging()
        self._ready = False

    def ensure_tables(self, spark: SparkSession, like: DataFrame) -> None:
        if self._ready:
            return
        with Connection(spark, self.target) as c:
            if not c.table_exists(LEDGER_TABLE):
                c.execute(c.dialect.create_ledger(LEDGER_TABLE))
            for table in (self.target.table, self.stage.table):
                c.create_absent(table, like)
        self._ready = True

    def __call__(self, batch: DataFrame, batch_id: int, cached: bool = False) -> None:
        spark = batch.sparkSession
        self.ensure_tables(spark, batch)
        key = stream_key(spark, self.query_key)
        with Connection(spark, self.target) as c:
            if c.ledger_has(key, batch_id):
                run_only(batch)
                return
        rows = batch if cached else batch.persist()
        try:
            empty = rows.isEmpty()
            if not empty:
                overwrite(rows, self.stage)
            with Connection(spark, self.target) as c:
                moves = [] if empty else [c.dialect.move(self.stage.table, self.target.table, batch.columns)]
                c.run_and_record(moves, key, batch_id)
        finally:
            if not cached:
                rows.unpersist()
