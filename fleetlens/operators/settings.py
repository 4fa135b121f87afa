"""Cluster settings: free-form JSON documents, flattened to one ``(cluster_id, path, value_json)`` row per leaf."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    exists,
    explode,
    inline,
    lit,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    try_reflect,
    when,
)

from fleetlens.functions import documents, json_values
from fleetlens.functions.arrays import or_empty
from fleetlens.functions.conditions import holds, setting_contains, setting_equals
from fleetlens.functions.scalars import is_true
from fleetlens.operators.lookups import filter_accepted_requests, select_with_key
from fleetlens.operators.rows import union_all, update_rows, where_in, with_computed

# Placeholders available to settings templates in addition to the site's, mapped to their SQL expressions.
RELEASE_PLACEHOLDERS = {"VERSION": "version", "OS": "lower(operating_system)"}
CLUSTER_PLACEHOLDERS = {
    "CLUSTER_ID": "string(cluster_id)",
    "CLUSTER_NAME": "name",
    **RELEASE_PLACEHOLDERS,
}
MASTER_IP = "10.0.0.2"


def with_json_pointers(leaves: DataFrame) -> DataFrame:
    """Convert each leaf's path to a JSON Pointer, such as ``/storage/osd_pool_size``."""
    return leaves.select(
        "cluster_id", documents.json_pointer("path").alias("path"), "value_json"
    )


def merge_cluster_settings(clusters: DataFrame) -> DataFrame:
    """Deep-merge each cluster's editable settings over its generated settings and return the leaves."""
    return select_with_key(
        clusters, "cluster_id", inline(documents.leaves("base_attrs", "editable_attrs"))
    )


def merge_layers(leaves: DataFrame) -> DataFrame:
    """Deep-merge any number of documents per cluster, ordered by the sortable ``layer`` column.

    A leaf is kept unless a later layer replaces one of its ancestors or adds a descendant. Only the latest
    event of each kind on a path matters, so a long history is aggregated to one row per path before the
    shuffle, and downstream work is bounded by the size of the documents.
    """
    depth = explode(sequence(lit(1), size("path"))).alias("depth")
    prefix_columns = [
        F.slice("path", 1, "depth").alias("prefix"),
        (col("depth") == size("path")).alias("is_own"),
    ]
    paths = (
        leaves.select("*", depth)
        .select("cluster_id", "layer", "value_json", *prefix_columns)
        .groupBy("cluster_id", col("prefix").alias("path"))
        .agg(
            F.expr("max(if(is_own, struct(layer, value_json), NULL)) AS leaf"),
            # An empty object merges with the existing value; any other leaf overwrites it.
            F.expr(
                "max(if(is_own AND value_json != '{}', layer, NULL)) AS replaced_in"
            ),
            F.expr("max(if(is_own, NULL, layer)) AS filled_in"),
        )
    )
    prefix_replaced_in = F.max(F.expr("if(is_own, replaced_in, NULL)")).over(
        Window.partitionBy("cluster_id", "prefix")
    )
    return (
        paths.repartition("cluster_id")
        .select("*", depth)
        .select("*", *prefix_columns)
        .withColumn("cleared_in", prefix_replaced_in)
        .where("leaf IS NOT NULL")
        .groupBy("cluster_id", "path", "leaf", "filled_in")
        .agg(F.max("cleared_in").alias("cleared_in"))
        .where(
            "(cleared_in IS NULL OR leaf.layer >= cleared_in) AND (filled_in IS NULL OR filled_in < cleared_in)"
        )
        .select("cluster_id", "path", "leaf.value_json")
    )


def extract_settings_patches(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the accepted requests that patch a known cluster's editable settings."""
    patches = filter_accepted_requests(requests, "PATCH", "/api/clusters/ID/attributes")
    return where_in(patches, "url_id", clusters.select("id")).withColumnRenamed(
        "url_id", "cluster_id"
    )


def patch_settings(clusters: DataFrame, patches: DataFrame) -> DataFrame:
    """Deep-merge each cluster's patches into its ``editable_attrs`` in chronological order."""
    patched_cluster_ids = patches.select("cluster_id").distinct()
    stored_documents = select_with_key(
        clusters, "cluster_id", col("editable_attrs").alias("body")
    ).join(patched_cluster_ids, "cluster_id", "left_semi")
    # The stored document has null ts and seq, so it sorts as the first layer.
    leaves = (
        union_all([stored_documents, patches])
        .select(
            "cluster_id",
            struct("ts", "seq").alias("layer"),
            inline(documents.leaves("body")),
        )
        .where("layer.seq IS NULL OR (path[0] = 'editable' AND size(path) > 1)")
        .withColumn(
            "path", F.expr("if(layer.seq IS NULL, path, slice(path, 2, size(path)))")
        )
    )
    merged_documents = build_json_documents(merge_layers(leaves), "text")
    return update_rows(
        clusters, merged_documents, "cluster_id", {"editable_attrs": col("change.text")}
    )


def unreadable_settings(clusters: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the malformed stored documents and patches that the merge treats as empty."""
    stored_documents = select_with_key(
        clusters, "cluster_id", "base_attrs", "editable_attrs"
    ).unpivot("cluster_id", None, "origin", "text")
    invalid_documents = stored_documents.where(
        col("text").isNotNull() & ~documents.has_object("text")
    )
    invalid_patches = patches.where(~documents.has_object("body", "editable"))
    return union_all(
        [
            invalid_documents,
            invalid_patches.selectExpr(
                "cluster_id", "'patch' AS origin", "body AS text", "seq"
            ),
        ]
    )


def resolve_effective_settings(leaves: DataFrame) -> DataFrame:
    """Resolve the leaves of merged settings to the effective values passed to a deployment.

    Each setting is unwrapped to its ``group.setting.value``, the members of ``common`` are promoted to the root, and
    each boolean flag in ``additional_components`` becomes ``<component>.enabled``.
    """

    def any_in_partition(condition: str, *partition_keys: str) -> Column:
        return bool_or(condition).over(
            Window.partitionBy("cluster_id", *map(F.expr, partition_keys))
        )

    # A cluster's leaves come from a single row, so it is safe to repartition by cluster once for all three steps.
    unwrapped = (
        leaves.repartition("cluster_id")
        .withColumn("is_value", F.expr("get(path, 2) <=> 'value'"))
        .withColumn("has_value", any_in_partition("is_value", "slice(path, 1, 2)"))
        .where("is_value OR NOT has_value")
        .withColumn(
            "path",
            F.expr(
                "if(is_value, slice(path, 1, 2) || slice(path, 4, size(path)), path)"
            ),
        )
    )
    promoted = (
        unwrapped.where("NOT (path = array('common') AND value_json = '{}')")
        .withColumn("is_common", F.expr("path[0] = 'common' AND size(path) > 1"))
        .withColumn("path", F.expr("if(is_common, slice(path, 2, size(path)), path)"))
        .withColumn("has_common", any_in_partition("is_common", "path[0]"))
        .where("is_common OR NOT has_common")
    )
    return (
        promoted.withColumn(
            "is_component",
            F.expr(
                "path[0] = 'additional_components' AND (size(path) > 1 OR value_json = '{}')"
            ),
        )
        .where(
            "NOT is_component OR (size(path) = 2 AND value_json IN ('true', 'false'))"
        )
        .withColumn("path", F.expr("if(is_component, array(path[1], 'enabled'), path)"))
        .withColumn("has_switch", any_in_partition("is_component", "path[0]"))
        .where("is_component OR NOT has_switch OR get(path, 1) != 'enabled'")
        .select(leaves.columns)
    )


def flatten_templates(
    releases: DataFrame,
    site_values: Mapping[str, str],
    placeholders: Mapping[str, str] = CLUSTER_PLACEHOLDERS,
) -> DataFrame:
    """Flatten settings templates into leaves, once per release rather than once per cluster."""
    leaves = documents.template_leaves("defaults", [*site_values, *placeholders])
    return select_with_key(
        releases, "release_id", "version", "operating_system", leaves.alias("leaves")
    )


def expand_templates(
    clusters: DataFrame, templates: DataFrame, site_values: Mapping[str, str]
) -> DataFrame:
    """Return each cluster's template leaves with placeholders substituted in a single pass."""
    cluster_templates = select_with_key(
        clusters, "cluster_id", "name", "release_id"
    ).join(templates, "release_id")
    return _fill_placeholders(
        cluster_templates, "cluster_id", site_values, CLUSTER_PLACEHOLDERS
    )


def expand_release_settings(
    releases: DataFrame, site_values: Mapping[str, str]
) -> DataFrame:
    """Expand each release's template leaves for an unallocated node, leaving cluster placeholders unresolved."""
    return _fill_placeholders(
        flatten_templates(releases, site_values, RELEASE_PLACEHOLDERS),
        "release_id",
        site_values,
        RELEASE_PLACEHOLDERS,
    )


def _fill_placeholders(
    templates: DataFrame,
    key: str,
    site_values: Mapping[str, str],
    placeholders: Mapping[str, str],
) -> DataFrame:
    values = {name: lit(value) for name, value in site_values.items()} | {
        name: F.expr(expr) for name, expr in placeholders.items()
    }
    context = create_map(
        *(part for name, value in values.items() for part in (lit(name), value))
    )
    escaped_context = transform_values(
        context,
        lambda _, value: regexp_replace(
            json_values.to_json_string(value), r'\A"|"\z', ""
        ),
    )
    rendered_tokens = transform(
        "pieces",
        lambda token: coalesce(token["text"], try_element_at("context", token["slot"])),
    )
    return (
        templates.select(key, escaped_context.alias("context"), "leaves")
        .select(key, "context", inline("leaves"))
        .select(key, "path", array_join(rendered_tokens, "").alias("value_json"))
    )


def build_json_documents(leaves: DataFrame, output_column: str) -> DataFrame:
    """Reassemble each cluster's leaves into a canonical JSON document in ``output_column``."""
    leaves_by_cluster = leaves.groupBy("cluster_id").agg(
        collect_list(struct("path", "value_json")).alias("leaves")
    )
    return leaves_by_cluster.select(
        "cluster_id", documents.from_leaves("leaves").alias(output_column)
    )


def template_gaps(templates: DataFrame) -> DataFrame:
    """Return the unresolved placeholders and generators in each release's template."""
    leaves = templates.select("release_id", inline("leaves"))
    unresolved = leaves.select(
        "release_id",
        documents.json_pointer("path").alias("path"),
        explode("pieces.unknown").alias("unknown"),
    )
    return unresolved.dropna(subset="unknown").distinct()


def build_standard_rules() -> dict[str, Column]:
    """Build the standard monitoring rules as predicates over a cluster's columns and parsed ``settings``."""
    return {
        "debug_in_ha": setting_equals("common.debug.value", "true")
        & (col("mode") != "multinode"),
        "any_ceph": setting_equals("storage.volumes_ceph.value", "true")
        | setting_equals("storage.images_ceph.value", "true"),
        "no_log_server": setting_equals("syslog.syslog_server.value", "null"),
        "two_replicas": setting_equals("storage.osd_pool_size.value", '"2"'),
        "plain_elevator": ~setting_contains("kernel_params.kernel.value", "bfq"),
    }


def evaluate_rules(clusters: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate all rules in one scan and return ``(cluster_id, rule, holds)``; ``holds`` is null if indeterminate."""
    parsed = with_computed(clusters, settings=json_values.parse("editable_attrs"))
    rule_results = (
        struct(lit(name).alias("rule"), predicate.alias("holds"))
        for name, predicate in rules.items()
    )
    return select_with_key(parsed, "cluster_id", inline(array(*rule_results)))


def audit_settings(clusters: DataFrame) -> DataFrame:
    """Return the string settings that fail their validation regex, excluding disabled or restricted settings."""

    def get_string(column: str, path: str) -> Column:
        return json_values.scalar(json_values.at(column, path), "string")

    def is_restricted(column: str, path: str) -> Column:
        restrictions = or_empty(json_values.elements(json_values.at(column, path)))
        return exists(
            restrictions,
            lambda condition: holds(
                json_values.scalar(condition, "string"), "settings"
            ),
        )

    settings = (
        with_computed(
            select_with_key(clusters, "cluster_id", "editable_attrs"),
            settings=json_values.parse("editable_attrs"),
        )
        .select(
            "cluster_id",
            "settings",
            explode(json_values.members("settings")).alias("setting_group", "group"),
        )
        .where(
            ~is_true(setting_equals("metadata.enabled", "false", "group"))
            & ~is_restricted("group", "metadata.restrictions")
        )
        .select(
            "cluster_id",
            "settings",
            "setting_group",
            explode(json_values.members("group")).alias("setting", "spec"),
        )
    )
    settings_with_patterns = with_computed(
        settings,
        value=get_string("spec", "value"),
        pattern=get_string("spec", "regex.source"),
    )
    # A malformed pattern would fail the job, and Spark has no try_ variant of regexp_like.
    is_valid_pattern = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), col("pattern")
    ).isNotNull()
    fails_validation = when(
        is_valid_pattern, ~regexp_like("value", concat(lit("(?d)"), "pattern"))
    )
    return (
        settings_with_patterns.where("value IS NOT NULL AND pattern != ''")
        .where(fails_validation & ~is_restricted("spec", "restrictions"))
        .select(
            "cluster_id",
            "setting_group",
            "setting",
            "value",
            get_string("spec", "regex.error").alias("error"),
        )
    )
