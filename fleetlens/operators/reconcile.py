"""Reconcile each node's configured NICs with those reported by its hardware.

The expressions here use three array columns per node: ``stored`` (configured NICs, sorted by id), ``reported``
(reported NICs) and ``partners`` (for each reported NIC, the id of the matching stored NIC, or null).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    inline_outer,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fleetlens.functions.addresses import cidr_span, ip_number, in_span
from fleetlens.functions.arrays import (
    first_where,
    has_item,
    items,
    sort_by_fields,
    collect_sorted,
)
from fleetlens.functions.fleet import nics
from fleetlens.operators.lookups import select_with_key, with_admin_network
from fleetlens.operators.rows import (
    union_all,
    update_rows,
    with_computed,
    assign_new_ids,
)
from fleetlens.operators.wiring import has_assigned_networks

# NIC fields that come from hardware reports rather than from administrator configuration.
REPORTED_FIELDS = ("name", "mac", "ip", "current_speed")
NEW_NIC_DEFAULTS = '{"type": "ether", "pxe": false, "network_ids": []}'


def _get_reported_fields(nic: Column) -> list[Column]:
    return [nic[field].alias(field) for field in REPORTED_FIELDS]


def _match_nics_by_field(field: str) -> Column:
    """Fill missing ``partners`` entries from left to right with the first unmatched stored NIC equal on ``field``."""

    def append_match(acc: Column, nic: Column) -> Column:
        matched_ids = concat(acc, "partners")
        candidate = first_where(
            "stored",
            lambda stored_nic: (stored_nic[field] == nic[field])
            & ~has_item(matched_ids, stored_nic["id"]),
        )
        return array_append(acc, coalesce(get("partners", size(acc)), candidate["id"]))

    return aggregate("reported", array().cast("array<bigint>"), append_match)


def _build_action(action: Column, interface_id: Column, nic: Column) -> Column:
    return struct(
        action.alias("action"),
        interface_id.alias("interface_id"),
        *_get_reported_fields(nic)
    )


def _build_reported_nic_action(nic: Column, partner: Column) -> Column:
    reported_values = struct(*_get_reported_fields(nic))
    is_unchanged = exists(
        "stored",
        lambda stored_nic: (stored_nic["id"] == partner)
        & (struct(*_get_reported_fields(stored_nic)) == reported_values),
    )
    return _build_action(
        when(partner.isNull(), "insert").when(is_unchanged, "keep").otherwise("update"),
        partner,
        nic,
    )


def _is_safe_to_reconcile() -> Column:
    """Check that the report includes an admin interface to reach the node and every NIC with assigned networks."""

    def is_admin_interface(nic: Column) -> Column:
        return (nic["mac"] == col("mac")) | in_span(
            ip_number(nic["ip"]), "admin.subnet"
        )

    def is_assigned_but_unreported(nic: Column) -> Column:
        return has_assigned_networks(nic) & ~has_item("reported.name", nic["name"])

    return exists("reported", is_admin_interface) & ~exists(
        "stored", is_assigned_but_unreported
    )


def reconcile_interfaces(nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """Return a ``keep``, ``update``, ``insert`` or ``delete`` action for each NIC.

    NICs are matched by MAC first, and the rest by name. A node that is unsafe to reconcile gets one ``skip`` action.
    """
    valid_nics = F.filter(
        items("meta.interfaces"), lambda nic: (nic["name"] != "") & (nic["mac"] != "")
    )
    nodes_with_matches = with_computed(
        with_admin_network(nodes, networks, cidr_span("cidr").alias("subnet")),
        stored=sort_by_fields(nics(), "id"),
        reported=transform(
            valid_nics, lambda nic: nic.withField("mac", lower(nic["mac"]))
        ),
        partners=array().cast("array<bigint>"),
    )
    for field in ("mac", "name"):
        nodes_with_matches = with_computed(
            nodes_with_matches, partners=_match_nics_by_field(field)
        )
    unmatched_nics = F.filter("stored", lambda nic: ~has_item("partners", nic["id"]))
    actions = concat(
        zip_with("reported", "partners", _build_reported_nic_action),
        transform(
            unmatched_nics, lambda nic: _build_action(lit("delete"), nic["id"], nic)
        ),
    )
    return select_with_key(
        nodes_with_matches,
        "node_id",
        inline_outer(when(_is_safe_to_reconcile(), actions)),
    ).fillna({"action": "skip"})


def apply_interface_actions(
    nodes: DataFrame, actions: DataFrame, node_history: DataFrame
) -> DataFrame:
    """Apply reconciliation actions to nodes, preserving bonds and each matched NIC's networks, MTU and bond."""
    used_ids = node_history.select(explode("interfaces.id").alias("id"))
    inserts = assign_new_ids(
        actions.where("action = 'insert'"), used_ids, ["node_id", *REPORTED_FIELDS]
    )
    updates_and_deletes = actions.where(
        "action IN ('update', 'delete')"
    ).withColumnRenamed("interface_id", "id")
    edit_struct = struct("id", "action", *REPORTED_FIELDS)
    edits_by_node = (
        union_all([inserts, updates_and_deletes])
        .groupBy("node_id")
        .agg(collect_sorted(edit_struct).alias("edits"))
    )
    interface_schema = nodes.schema["interfaces"].dataType.elementType

    def get_stored_or_default(edit: Column) -> Column:
        stored_nic = first_where(
            "interfaces", lambda interface: interface["id"] == edit["id"]
        )
        return coalesce(stored_nic, from_json(lit(NEW_NIC_DEFAULTS), interface_schema))

    def apply_edit(edit: Column, base_nic: Column) -> Column:
        source_by_field = {
            field: edit if field in ("id", *REPORTED_FIELDS) else base_nic
            for field in interface_schema.names
        }
        return struct(
            *(source[field].alias(field) for field, source in source_by_field.items())
        )

    unchanged_interfaces = F.filter(
        items("interfaces"),
        lambda interface: ~has_item("change.edits.id", interface["id"]),
    )
    upserts = F.filter("change.edits", lambda edit: edit["action"] != "delete")
    interfaces = concat(
        unchanged_interfaces,
        zip_with(upserts, transform(upserts, get_stored_or_default), apply_edit),
    )
    return update_rows(
        nodes,
        edits_by_node,
        "node_id",
        {"interfaces": sort_by_fields(interfaces, "id")},
    )
