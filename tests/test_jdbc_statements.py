"""The statements the JDBC warehouse sends, captured without a database."""

from keelson.plans.estate import STAFF_SCHEMA
from keelson.sources.warehouse import JdbcWarehouse


class Recording(JdbcWarehouse):
    """A JDBC warehouse whose database calls are recorded instead of sent."""

    def __init__(self, spark):
        # Made-up connection settings; nothing connects to them.
        super().__init__(spark, "jdbc:example://warehouse/db", {"user": "loader", "password": "pw-made-up-for-test"})
        self.sent, self.replaced, self.dropped, self.tables = [], [], [], set()

    def execute(self, statements):
        self.sent.append(list(statements))

    def replace(self, table, df):
        self.replaced.append((table, df.count()))
        self.tables.add(table)

    def exists(self, table):
        return table in self.tables

    def drop(self, table):
        if self.exists(table):
            self.dropped.append(table)
            self.tables.discard(table)


def test_delete_is_one_quoted_statement_without_credentials(spark):
    wh = Recording(spark)
    wh.delete_matching('hr.staff"x', "stage", ["id", "region_code"])
    (stmts,) = wh.sent
    assert stmts == [
        'DELETE FROM "hr"."staff""x" m WHERE EXISTS (SELECT 1 FROM "stage" s '
        'WHERE s."id" = m."id" AND s."region_code" = m."region_code")'
    ]
    assert not any("pw-made-up-for-test" in sql or "loader" in sql for sql in stmts)


def test_csv_load_stages_inserts_in_one_transaction_and_drops_stage(spark, tmp_path):
    wh = Recording(spark)
    path = str(tmp_path / "load")
    spark.createDataFrame([(1, "a", None, None, None, "r1")], STAFF_SCHEMA).write.options(header=True).csv(path)
    wh.append_csv("staff", path, STAFF_SCHEMA)
    assert wh.replaced == [("staff_load_stage", 1)]
    cols = '"id", "name", "age", "salary", "hire_date", "region_code"'
    assert wh.sent == [[f'INSERT INTO "staff" ({cols}) SELECT {cols} FROM "staff_load_stage"']]
    assert wh.dropped == ["staff_load_stage"]


def test_upsert_deletes_and_inserts_in_one_transaction(spark):
    wh = Recording(spark)
    wh.read = lambda table, split_by=None: spark.createDataFrame([], "id long, name string")
    wh.replace_matching("staff", "stage", ["id"])
    assert wh.sent == [[
        'DELETE FROM "staff" m WHERE EXISTS (SELECT 1 FROM "stage" s WHERE s."id" = m."id")',
        'INSERT INTO "staff" ("id", "name") SELECT "id", "name" FROM "stage"',
    ]]


def test_stream_batches_are_recorded_with_their_rows(spark):
    wh = Recording(spark).for_stream("it's")
    assert wh.last_batch("staff") is None
    wh.delete_matching("staff", "stage", ["id"], batch_id=4)
    (stmts,) = wh.sent
    assert len(stmts) == 2
    assert stmts[1] == """INSERT INTO "stream_batches" ("table_name", "stream", "batch_id") VALUES ('staff', 'it''s', 4)"""
    wh.read = lambda table, split_by=None: spark.createDataFrame(
        [("staff", "it's", 3), ("staff", "it's", 4), ("staff", "other", 9)], "table_name string, stream string, batch_id long")
    assert wh.last_batch("staff") == 4


def test_export_reads_parallel_ranges(spark):
    wh = Recording(spark)
    asked = []
    wh.query = lambda sql, column=None: asked.append((sql, column))
    wh.read("hr.staff", "id")
    assert asked == [('SELECT * FROM "hr"."staff"', "id")]
