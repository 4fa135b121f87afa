"""Build the deployment facts document for each node and role.

Listing every peer in every document would scale quadratically with cluster size. Each document therefore
includes only the node count and leader per role; the full list is ``cluster_members``, which is written once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from fleetlens.functions import documents, json_values
from fleetlens.functions.arrays import has_item, or_empty, collect_sorted
from fleetlens.functions.fleet import (
    held_roles,
    is_not_pending_deletion,
    primary_role_name,
)
from fleetlens.functions.scalars import is_true, or_default
from fleetlens.operators import inventory, settings, wiring
from fleetlens.operators.lookups import cluster_nodes, select_with_key
from fleetlens.operators.rows import prepare_skew_join, union_all, with_computed
from fleetlens.operators.steps import (
    CONTAINER_TYPES,
    STEP_KEYS,
    get_latest_definitions,
    extract_edges,
)


def cluster_members(
    nodes: DataFrame, clusters: DataFrame, primaries: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return one row per cluster node and role with its network addresses, excluding nodes pending deletion."""
    address = struct("network", "address")
    addresses = (
        endpoints.where("address IS NOT NULL")
        .groupBy("node_id")
        .agg(collect_set(address).alias("addresses"))
    )
    return (
        select_with_key(
            cluster_nodes(nodes.where(is_not_pending_deletion()), clusters),
            "node_id",
            "*",
        )
        .join(addresses, "node_id", "left")
        .withColumn("role", explode(held_roles()))
        .join(primaries, ["cluster_id", "node_id", "role"], "left")
        .select(
            "cluster_id",
            "node_id",
            "role",
            "fqdn",
            isnotnull("primary_role").alias("primary"),
            sort_array(or_empty("addresses")).alias("addresses"),
        )
    )


def cluster_facts(
    clusters: DataFrame, releases: DataFrame, members: DataFrame, vips: DataFrame
) -> DataFrame:
    """Build the ``cluster``, ``settings`` and ``peers`` JSON strings shared by all documents in a cluster."""
    settings_json = settings.build_json_documents(
        settings.resolve_effective_settings(settings.merge_cluster_settings(clusters)),
        "settings",
    )
    leader = min_by(
        struct("node_id", "fqdn", "primary", "addresses"),
        struct(~col("primary"), "node_id"),
    )
    peers = (
        members.groupBy("cluster_id", "role")
        .agg(count("*").alias("nodes"), leader.alias("leader"))
        .groupBy("cluster_id")
        .agg(collect_sorted(struct("role", "nodes", "leader")).alias("peers"))
    )
    cluster_vips = (
        vips.where("ip IS NOT NULL")
        .groupBy("cluster_id")
        .agg(collect_sorted(struct("network_id", "ip")).alias("vips"))
    )
    cluster = struct(
        "id",
        "mode",
        "net_provider",
        "net_config",
        "version",
        "operating_system",
        or_empty("vips").alias("vips"),
    )
    return (
        select_with_key(clusters, "cluster_id", "*")
        .join(
            select_with_key(releases, "release_id", "version", "operating_system"),
            "release_id",
            "left",
        )
        .join(peers, "cluster_id")
        .join(settings_json, "cluster_id", "left")
        .join(cluster_vips, "cluster_id", "left")
        .select(
            "cluster_id",
            to_json(cluster).alias("cluster"),
            or_default("settings", "{}").alias("settings"),
            to_json("peers").alias("peers"),
        )
    )


def network_schemes(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Build each node's ``network_scheme`` JSON string from its NICs, bonds, endpoints and routes to remote subnets."""
    endpoint = struct(
        "network", "dev", "vlan", "address", "netmask", "broadcast", "gateway"
    )
    routes_by_node = wiring.remote_networks(nodes, clusters, networks).groupBy(
        "node_id"
    )
    scheme = struct(
        "nics",
        "bonds",
        or_empty("endpoints").alias("endpoints"),
        or_empty("routes").alias("routes"),
    )
    return (
        inventory.build_node_details(nodes, clusters, networks)
        .join(
            endpoints.groupBy("node_id").agg(
                collect_sorted(endpoint).alias("endpoints")
            ),
            "node_id",
            "left",
        )
        .join(
            routes_by_node.agg(
                collect_sorted(struct("network", "cidrs")).alias("routes")
            ),
            "node_id",
            "left",
        )
        .select("node_id", to_json(scheme).alias("network_scheme"))
    )


def role_steps(steps: DataFrame, levels: DataFrame, members: DataFrame) -> DataFrame:
    """Return the non-container ``steps`` for each cluster and role in topological order.

    A step runs on its own roles and those inherited from its groups. Steps in or downstream of a cycle sort last.
    """
    definitions = get_latest_definitions(steps, "type", "roles")
    groups = definitions.where("type = 'group'").selectExpr(
        "cluster_id", "step AS to_step", "roles"
    )
    inherited = extract_edges(steps).join(
        prepare_skew_join(groups, "cluster_id", "to_step"), ["cluster_id", "to_step"]
    )
    step_roles = definitions.select(*STEP_KEYS, "roles").union(
        inherited.select("cluster_id", "from_step", "roles")
    )
    target_roles = when(has_item("roles", "*"), lit(["*"])).when(
        ~has_item("roles", "master"), col("roles")
    )
    cluster_roles = (
        members.select("cluster_id", "role")
        .distinct()
        .withColumn("audience", expr("explode(array(role, '*'))"))
    )
    executable_steps = definitions.where(
        ~is_true(col("type").isin(*CONTAINER_TYPES))
    ).join(levels, STEP_KEYS)
    sortable_step = struct(
        isnull("level"), struct("level", "step", "type").alias("step")
    )
    return (
        step_roles.select(*STEP_KEYS, explode(target_roles).alias("audience"))
        .join(cluster_roles, ["cluster_id", "audience"])
        .join(executable_steps, STEP_KEYS)
        .groupBy("cluster_id", "role")
        .agg(sort_array(collect_set(sortable_step))["step"].alias("steps"))
    )


def deployment_facts(
    members: DataFrame,
    shared_facts: DataFrame,
    schemes: DataFrame,
    steps: DataFrame,
    waves: DataFrame,
    overrides: DataFrame,
) -> DataFrame:
    """Build one ``document`` per member row. ``priority`` is its first wave, or null if no group has its role.

    Nodes with uploaded documents in ``overrides`` are marked ``overridden`` and get only those documents.
    """
    member_keys = ["cluster_id", "node_id", "role"]
    document = json_values.to_json_object(
        {
            "node": to_json(struct(col("node_id").cast("string").alias("uid"), "fqdn")),
            "role": json_values.to_json_string(
                when(col("primary"), primary_role_name(col("role"))).otherwise(
                    col("role")
                )
            ),
            "priority": col("priority").cast("string"),
            "steps": to_json(or_empty("steps")),
            **{
                name: col(name)
                for name in ("cluster", "settings", "peers", "network_scheme")
            },
        }
    )
    generated = (
        members.join(overrides, "node_id", "left_anti")
        .join(
            waves.groupBy(*member_keys).agg(F.min("wave").alias("priority")),
            member_keys,
            "left",
        )
        .join(schemes, "node_id")
        .join(steps, ["cluster_id", "role"], "left")
        .join(shared_facts, "cluster_id")
        .select(
            *member_keys,
            "primary",
            "priority",
            lit(False).alias("overridden"),
            document.alias("document")
        )
    )
    return union_all([generated, overrides.withColumn("overridden", lit(True))])


def latest_uploaded_documents(
    uploads: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each node's distinct custom documents from its cluster's latest upload, skipping nodes pending deletion."""
    latest_keys = uploads.groupBy("cluster_id").agg(
        F.max("upload_no").alias("upload_no")
    )
    latest_uploads = uploads.join(
        prepare_skew_join(latest_keys, *latest_keys.columns), latest_keys.columns
    )
    parsed = with_computed(
        latest_uploads,
        said=json_values.decode("document", "struct<uid: string, role: string>"),
    )
    retained_nodes = cluster_nodes(
        nodes.where(is_not_pending_deletion()), clusters
    ).selectExpr("cluster_id", "id", "string(id) AS uid")
    matched = parsed.select("cluster_id", "said.*", "document").join(
        retained_nodes, ["cluster_id", "uid"]
    )
    canonical = select_with_key(
        matched,
        "node_id",
        "cluster_id",
        "role",
        documents.canonical("document").alias("document"),
    )
    return canonical.distinct().where("document IS NOT NULL")
