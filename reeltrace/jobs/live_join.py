"""A many-to-one join that is updated incrementally as rows arrive on either side."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import union_by_name
from reeltrace.storage.merged import MergedTable


class LiveJoin:
    """A stateful join where each string ``key`` has one ``value`` and any number of members, each with a ``detail``.

    ``value`` and ``detail`` are structs with the given fields. Duplicates for a key or member resolve to the maximum
    struct, so batches can arrive out of order or be replayed after a restart. Values and members are stored separately:
    a new member reads only its key's value, and existing members are read only when a new value arrives.
    """

    def __init__(
        self, spark: SparkSession, root: str, value_fields: str, detail_fields: str
    ):
        schema = (
            f"key string, is_value boolean, member string, value struct<{value_fields}>"
        )
        schema += f", detail struct<{detail_fields}>"
        self._table = MergedTable(
            spark, root, schema, _combine, sort_by=["key", "is_value"]
        )

    def update(self, values: DataFrame, members: DataFrame) -> DataFrame:
        """Upsert ``values(key, value)`` and ``members(key, member, detail)``, and return the affected join rows.

        The result covers the new members and all members of any key with a value in this batch. Its columns are
        ``key``, ``member``, ``detail`` and the current ``value`` (null if unmatched). A member may also appear with
        superseded details. Null keys never match.
        """
        existing_segments = self._table.segments()
        inputs = [
            values.selectExpr("*", "true AS is_value"),
            members.selectExpr("*", "false AS is_value"),
        ]
        updates = self._table.merge(union_by_name(inputs))
        lookup_keys = updates.where("key IS NOT NULL").selectExpr(
            "key", "explode(array(true, NOT is_value)) AS is_value"
        )
        existing = existing_segments.covering(lookup_keys).where("key IS NOT NULL")
        rows = union_by_name(
            [
                updates.selectExpr("*", "true AS is_new"),
                existing.selectExpr("*", "false AS is_new"),
            ]
        )
        current_values = (
            rows.where("is_value")
            .groupBy("key")
            .agg(F.expr("max(struct(value, is_new)) AS best"))
        )
        joined = lookup(
            rows.where("NOT is_value"), current_values, "key", salt_nulls_by="member"
        )
        return joined.where("is_new OR best.is_new").select(
            "key", "member", "detail", "best.value"
        )


def _combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "is_value", "member").agg(
        F.expr("max(value) AS value"), F.expr("max(detail) AS detail")
    )
