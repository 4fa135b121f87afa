"""Jobs over cluster settings. Documents are flattened to one row per leaf, keyed by JSON Pointer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetlens.operators import settings
from fleetlens.operators.deployment import DOMAIN
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet


def settings_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the logged settings patches to every cluster and merge the result over its generated settings.

    Updates ``clusters``. Malformed documents and patches are treated as empty and listed in ``unreadable_settings``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    patches = settings.extract_settings_patches(fleet.api_requests, fleet.clusters)
    with fleet.commit("settings_merge") as draft:
        draft.replace("clusters", settings.patch_settings(fleet.clusters, patches))
        draft.replace(
            "unreadable_settings", settings.unreadable_settings(fleet.clusters, patches)
        )
    return settings.with_json_pointers(settings.merge_cluster_settings(fleet.clusters))


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each cluster's settings into the effective values passed to a deployment."""
    merged_settings = settings.merge_cluster_settings(Fleet(spark, data_dir).clusters)
    return settings.with_json_pointers(
        settings.resolve_effective_settings(merged_settings)
    )


def settings_template_expansion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    master_ip: str = settings.MASTER_IP,
    domain: str = DOMAIN,
) -> DataFrame:
    """Expand the release settings template for each cluster and write unresolved placeholders to ``template_gaps``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    site_variables = {"MASTER_IP": master_ip, "DOMAIN": domain}
    templates = stage(settings.flatten_templates(fleet.releases, site_variables))
    fleet.publish("template_gaps", settings.template_gaps(templates))
    return settings.with_json_pointers(
        settings.expand_templates(fleet.clusters, templates, site_variables)
    )


def condition_evaluation(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Evaluate a set of conditions over the nested settings of every cluster.

    ``rules`` replaces the standard rules with named Spark SQL predicates over the cluster's columns and the
    variant column ``settings``, such as ``settings:common.debug.value::boolean AND mode != 'multinode'``.
    """
    conditions = (
        {name: expr(predicate) for name, predicate in rules.items()}
        if rules
        else settings.build_standard_rules()
    )
    return settings.evaluate_rules(Fleet(spark, data_dir).clusters, conditions)


def settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings across all clusters whose value does not match their validation pattern."""
    return settings.audit_settings(Fleet(spark, data_dir).clusters)
