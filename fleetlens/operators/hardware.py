"""Hardware facts: normalizing raw probe output, and describing and grouping node hardware."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    forall,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_multiply,
    when,
)

from fleetlens.functions.arrays import ColumnOrName, count_where, items, total
from fleetlens.functions.fleet import held_roles
from fleetlens.functions.scalars import (
    BIG_INTEGER,
    divide_floor,
    lookup,
    null_if_empty,
    format_one_decimal,
    or_default,
    format_size,
)
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import with_computed

UNSET_FIRMWARE_TEXT = "Not Specified"
# Linux block device majors of IDE, SCSI, Smart Array, Xen and virtio disks.
DISK_MAJORS = (3, 8, *range(65, 72), *range(104, 112), 202, 252, 253)
# Vendors of RAID controllers that report fixed disks as removable.
RAID_VENDORS = ("Adaptec", "IBM", "ServeRA")
DEFAULT_BLOCK_SIZE = 512
MEMORY_UNITS = {"kb": 2**10, "mb": 2**20, "gb": 2**30}

_ASCII_SPACE = " \t\n\v\f\r"
# VLAN and alias devices, such as eth0.101, vlan7 or eth1-br.
_VIRTUAL_NIC_PATTERN = r"(?s)\d\.\d+\z|vlan\d+\z|\d-."
_INLINE_SPACE_PATTERN = r"[^\S\n]"
_MEMORY_SIZE_PATTERN = rf"\d+{_INLINE_SPACE_PATTERN}+[kmg]b"


def _select_facts(reports: DataFrame) -> DataFrame:
    return reports.where("facts IS NOT NULL").select("seq", "facts.*")


def normalize_facts(reports: DataFrame) -> DataFrame:
    """Normalize raw probe output into hardware records, keeping only physical NICs and fixed disks."""

    def clean_firmware_text(name: str) -> Column:
        return nullif(
            null_if_empty(btrim(name, lit(_ASCII_SPACE))), lit(UNSET_FIRMWARE_TEXT)
        ).alias(name)

    def is_physical(nic: Column) -> Column:
        has_name_and_mac = (nic["name"] != "") & (nic["mac"] != "")
        return (
            has_name_and_mac
            & nic["type"].startswith("eth")
            & ~nic["name"].rlike(_VIRTUAL_NIC_PATTERN)
        )

    def clean_nic(nic: Column) -> Column:
        speed = when(nic["speed"].rlike(r"\A\d{1,9}\z"), nic["speed"].cast("int"))
        return struct(nic["name"], lower(nic["mac"]).alias("mac"), speed.alias("speed"))

    def is_disk(device: Column) -> Column:
        is_removable = device["removable"].eqNullSafe("1") & ~or_default(
            device["vendor"], ""
        ).isin(*RAID_VENDORS)
        is_virtual = or_default(device["devpath"], "").contains("virtual")
        return device["major"].isin(*DISK_MAJORS) & ~is_virtual & ~is_removable

    def clean_disk(device: Column) -> Column:
        block_size = or_default(nullifzero(device["block_size"]), DEFAULT_BLOCK_SIZE)
        size = try_multiply(or_default(device["sectors"], 0), block_size)
        return struct(
            translate(device["name"], "!", "/").alias("name"), size.alias("size")
        )

    cleaned = _select_facts(reports).select(
        "seq",
        clean_firmware_text("manufacturer"),
        clean_firmware_text("serial"),
        transform(F.filter(items("nics"), is_physical), clean_nic).alias("nics"),
        transform(F.filter(items("blocks"), is_disk), clean_disk).alias("disks"),
    )
    return cleaned.distinct()


def _parse_size_bytes(size_text: ColumnOrName) -> Column:
    """Parse a size such as ``16 GB`` into bytes; null for an empty string."""
    number = regexp_extract(size_text, r"\d+", 0).try_cast("bigint")
    return try_multiply(number, lookup(MEMORY_UNITS, lower(right(size_text, lit(2)))))


def _has_line(section: Column, pattern: str) -> Column:
    return section.rlike(f"(?md)^{pattern}$")


def _extract_field(section: Column, label: str, value_pattern: str) -> Column:
    """Extract the value from the first matching ``label: value`` line of a DMI dump section; empty if none matches."""
    return regexp_extract(
        section,
        f"(?imd)^{_INLINE_SPACE_PATTERN}*{label}:{_INLINE_SPACE_PATTERN}+({value_pattern})",
        1,
    )


def extract_memory_inventory(reports: DataFrame) -> DataFrame:
    """Extract installed memory, modules, slots and capacity from DMI tables, falling back to the OS-reported total."""
    sections = split("dmi", "\n\n+")
    memory_arrays = F.filter(
        sections, lambda section: _has_line(section, "Physical Memory Array")
    )
    devices = F.filter(
        sections,
        lambda section: _has_line(section, "Memory Device")
        & ~_has_line(section, "Physical Memory Array"),
    )
    parsed = with_computed(
        _select_facts(reports).select("seq", "dmi", "mem_total"),
        sizes=items(
            transform(
                devices,
                lambda section: _parse_size_bytes(
                    _extract_field(section, "Size", _MEMORY_SIZE_PATTERN)
                ),
            )
        ),
        slots=transform(
            memory_arrays,
            lambda section: _extract_field(
                section, "Number Of Devices", r"\d+"
            ).try_cast("int"),
        ),
        limits=transform(
            memory_arrays,
            lambda section: _parse_size_bytes(
                _extract_field(section, "Maximum Capacity", _MEMORY_SIZE_PATTERN)
            ),
        ),
        seen=_parse_size_bytes(regexp_extract("mem_total", r"(?i)\A\d+[kmg]b\z", 0)),
    )
    installed_bytes = total("sizes", BIG_INTEGER).try_cast("bigint")
    has_dmi_memory = installed_bytes > 0
    return parsed.select(
        "seq",
        when(has_dmi_memory, "dmi")
        .when(col("seen").isNotNull(), "os")
        .otherwise("none")
        .alias("origin"),
        when(has_dmi_memory, installed_bytes)
        .otherwise(col("seen"))
        .alias("total_bytes"),
        when(has_dmi_memory, F.size("sizes")).alias("modules"),
        when(has_dmi_memory, total("slots").try_cast("int")).alias("slots"),
        when(has_dmi_memory, total("limits", BIG_INTEGER).try_cast("bigint")).alias(
            "max_bytes"
        ),
    ).distinct()


def build_hardware_labels() -> dict[str, Column]:
    """Build display labels from ``meta``. Memory uses binary units and disks decimal, following vendor convention."""
    sizes = array_compact("meta.disks")["size"]
    gigabytes = when(
        forall(sizes, isnotnull), divide_floor(total(sizes, BIG_INTEGER), 10**9)
    )
    terabytes = (
        (gigabytes.cast("decimal(20,0)") / 1000).cast("decimal(20,3)").cast("string")
    )
    disk_label = when(gigabytes <= 100, concat(gigabytes, lit(".0 GB HDD"))).otherwise(
        concat(regexp_replace(terabytes, r"0{1,2}\z", ""), lit(" TB HDD"))
    )
    ram_label = concat(format_one_decimal("meta.memory.total", 2**30), lit(" GB RAM"))
    return {
        "cpu_label": concat(
            or_default(col("meta.cpu.total").cast("string"), "unknown"), lit(" CPUs")
        ),
        "ram_label": or_default(ram_label, "unknown RAM"),
        "disk_label": or_default(disk_label, "unknown HDD"),
        "link_label": concat(
            format_one_decimal(array_max("meta.interfaces.current_speed"), 1000),
            lit(" Gbps"),
        ),
    }


def describe_hardware(nodes: DataFrame) -> DataFrame:
    return select_with_key(
        nodes,
        "node_id",
        *(label.alias(name) for name, label in build_hardware_labels().items()),
    )


def group_nodes(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Group each cluster's nodes by role, by hardware and by both.

    A group with ``mixed_disks`` or ``mixed_nics`` cannot share a single disk layout or NIC configuration.
    """
    profiles = nodes.groupBy(
        "cluster_id",
        held_roles().alias("roles"),
        sort_array(
            transform(items("meta.disks"), lambda disk: or_default(disk["size"], 0))
        ).alias("disks"),
        or_default("meta.memory.total", 0).alias("memory"),
        F.size(items("meta.interfaces")).alias("nics"),
    ).count()
    profiles = with_computed(profiles, disk_bytes=total("disks", BIG_INTEGER))
    profiles = with_computed(
        profiles,
        hardware=concat_ws(
            " / ", format_size("disk_bytes", 256), format_size("memory", 1024)
        ),
    )

    def build_group_key(grouped_by: str, label: Column) -> Column:
        return struct(lit(grouped_by).alias("grouped_by"), label.alias("label"))

    combined_label = concat_ws("; ", array_join("roles", "+"), "hardware")
    group_keys = concat(
        transform("roles", lambda role: build_group_key("role", role)),
        array(
            build_group_key("hardware", col("hardware")),
            build_group_key("both", combined_label),
        ),
    )
    return (
        profiles.select("cluster_id", "disks", "nics", "count", inline(group_keys))
        .groupBy("cluster_id", "grouped_by", "label")
        .agg(
            F.sum("count").alias("nodes"),
            (F.min("disks") != F.max("disks")).alias("mixed_disks"),
            (F.min("nics") != F.max("nics")).alias("mixed_nics"),
        )
        .join(select_with_key(clusters, "cluster_id"), "cluster_id")
    )


def count_components(nodes: DataFrame) -> DataFrame:
    """Count each cluster's memory modules by size, CPUs by frequency and NICs by speed, and the nodes having them."""

    def count_by_rating(kind: str, components_col: str, rating_field: str) -> Column:
        # Count within each row to avoid a distinct count of nodes in the aggregation.
        ratings = items(components_col)[rating_field].cast("array<bigint>")
        return transform(
            array_distinct(ratings),
            lambda value: struct(
                lit(kind).alias("kind"),
                value.alias("rating"),
                count_where(ratings, lambda other: other.eqNullSafe(value)).alias(
                    "components"
                ),
            ),
        )

    component_counts = concat(
        count_by_rating("memory", "meta.memory.devices", "size"),
        count_by_rating("cpu", "meta.cpu.spec", "frequency"),
        count_by_rating("nic", "meta.interfaces", "current_speed"),
    )
    return (
        nodes.select("cluster_id", inline(component_counts))
        .groupBy("cluster_id", "kind", "rating")
        .agg(F.sum("components").alias("components"), count("*").alias("nodes"))
    )
