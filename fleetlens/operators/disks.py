"""Allocate node disk space to volumes and validate custom layouts. Sizes are in MiB."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    shiftright,
    struct,
    transform,
    when,
)

from fleetlens.functions import json_values
from fleetlens.functions.arrays import (
    ColumnOrName,
    count_where,
    has_item,
    items,
    or_empty,
    sort_by_fields,
    sorted_set,
    total,
)
from fleetlens.functions.fleet import held_roles
from fleetlens.functions.scalars import BIG_INTEGER, divide_floor, or_default
from fleetlens.operators.lookups import filter_accepted_requests, select_with_key
from fleetlens.operators.rows import get_latest_per_key, with_computed

GIB = 1024
# Reserved space: a boot record on each disk, a boot partition on the first, and LVM metadata per volume group.
BOOT_RECORD = 300
BOOT_PARTITION = 500
GROUP_METADATA = 64
# The root file system gets a fifth of the first disk: at least MIN_ROOT, or LARGE_ROOT if that exceeds MAX_ROOT.
MIN_ROOT = 15 * GIB
MAX_ROOT = 50 * GIB
LARGE_ROOT = 100 * GIB
MIN_IMAGE_CACHE_BYTES = 5 * 2**30
# Fallback for nodes whose roles define no volumes, as (volume, type, policy, min_mib).
DEFAULT_VOLUMES = (("os", "vg", "min", 0), ("soft", "vg", "all", 10 * GIB))

_VOLUMES_SCHEMA = (
    "array<struct<volume: string, type: string, policy: string, min_mib: bigint>>"
)


def bytes_to_mib(size_bytes: ColumnOrName) -> Column:
    return shiftright(or_default(size_bytes, 0), 20)


def swap_size(memory_bytes: ColumnOrName) -> Column:
    """Return the swap size: 2x RAM for up to 2 GiB of RAM, 1x up to 8 GiB, 0.5x up to 64 GiB, otherwise 4 GiB."""
    memory_mib = bytes_to_mib(memory_bytes)
    return (
        when(memory_mib <= 2 * GIB, memory_mib * 2)
        .when(memory_mib <= 8 * GIB, memory_mib)
        .when(memory_mib <= 64 * GIB, shiftright(memory_mib, 1))
        .otherwise(4 * GIB)
    )


def root_size(first_disk_mib: Column) -> Column:
    base_size = divide_floor(first_disk_mib, 5)
    return when(base_size > MAX_ROOT, LARGE_ROOT).otherwise(
        greatest(base_size, lit(MIN_ROOT))
    )


def with_volume_requirements(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Add each node's ``disks`` (sorted by name) and ``demands`` (its required volumes).

    ``in_cluster`` is true for nodes in a known cluster, and ``operating_system`` comes from that cluster's release.
    """
    templates = transform(
        sort_by_fields("roles", "name"),
        lambda role: struct(role["name"], items(role["volumes"]).alias("volumes")),
    )
    role_volumes = flatten(
        F.filter("templates", lambda role: has_item("held", role["name"]))["volumes"]
    )
    nodes = with_computed(
        nodes.withColumn("held", held_roles())
        .join(
            select_with_key(
                clusters, "cluster_id", "release_id", lit(True).alias("in_cluster")
            ),
            "cluster_id",
            "left",
        )
        .join(
            select_with_key(
                releases, "release_id", "operating_system", templates.alias("templates")
            ),
            "release_id",
            "left",
        ),
        wanted=or_empty(role_volumes),
        disks=transform(
            sort_by_fields("meta.disks", "name"),
            lambda disk: struct(disk["name"], bytes_to_mib(disk["size"]).alias("mib")),
        ),
    )
    unique_volumes = F.filter(
        "wanted",
        lambda volume, i: array_position("wanted.volume", volume["volume"]) == i + 1,
    )
    defaults = array(*(struct(*map(lit, volume)) for volume in DEFAULT_VOLUMES)).cast(
        _VOLUMES_SCHEMA
    )
    os_size = root_size(get("disks.mib", 0)) + swap_size("meta.memory.total")

    def build_requirement(volume: Column, index: Column) -> Column:
        has_no_spare_disk = (volume["policy"] == "full-disk") & (F.size("disks") == 1)
        return struct(
            volume["volume"],
            (index + 1).alias("position"),
            volume["type"],
            when(has_no_spare_disk, "all").otherwise(volume["policy"]).alias("policy"),
            when(volume["volume"] == "os", os_size)
            .otherwise(or_default(volume["min_mib"], 0))
            .alias("min_mib"),
        )

    volumes = when(F.size(items("wanted.volume")) > 0, unique_volumes).otherwise(
        defaults
    )
    return with_computed(
        nodes,
        demands=or_empty(
            when(F.size("disks") > 0, transform(volumes, build_requirement))
        ),
    )


def volume_requirements(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the volumes each node's roles require, with position and minimum size. Diskless nodes are omitted."""
    return select_with_key(
        with_volume_requirements(nodes, clusters, releases),
        "node_id",
        inline("demands"),
    )


def _cumulative_offsets(sizes: Column) -> Column:
    """Return the prefix sums of ``sizes``, starting at 0."""
    initial = lit([0]).cast("array<bigint>")
    return aggregate(
        sizes,
        initial,
        lambda offsets, size: array_append(offsets, element_at(offsets, -1) + size),
    )


def _volumes_with_policy(policy: str) -> Column:
    return F.filter("demands", lambda volume: volume["policy"] == policy)


def _usable_size(disk: Column, index: Column) -> Column:
    """Return the disk size minus reserved space. A reservation that does not fit is skipped."""
    vg_count = count_where("demands", lambda volume: volume["type"] == "vg")
    reservations = array(
        lit(BOOT_RECORD),
        when(index == 0, BOOT_PARTITION).otherwise(0),
        vg_count * GROUP_METADATA,
    )
    size = greatest(disk["mib"], lit(0))
    return aggregate(
        reservations,
        size,
        lambda free, reserved: when(reserved <= free, free - reserved).otherwise(free),
    )


def _volume_extent(volume: Column, start: Column, end: Column) -> Column:
    return struct(volume["volume"], start.alias("start"), end.alias("end"))


def _equal_share_extent(volume: Column, index: Column) -> Column:
    """Return an equal-sized extent for a volume in ``sharers``. The last volume also gets the remainder."""
    start = col("shared_start")
    end = col("shared_end")
    volume_count = F.size("sharers")
    extent_size = divide_floor(end - start, volume_count)
    offset = start + index * extent_size
    return _volume_extent(
        volume,
        offset,
        when(index + 1 < volume_count, offset + extent_size).otherwise(end),
    )


def plan_disks(nodes: DataFrame, clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute the default layout: the space allocated to each volume on each disk.

    A node's usable disk space is treated as one contiguous range, in which each volume is allocated one extent:
    ``min`` volumes from the start, a ``full-disk`` volume from the first unused disk onward, and ``all`` volumes
    in equal shares of the space between. A volume's size on a disk is the overlap of its extent with that disk.
    """
    node_offsets = with_computed(
        with_volume_requirements(nodes, clusters, releases),
        disk_ends=_cumulative_offsets(transform("disks", _usable_size)),
        min_ends=_cumulative_offsets(
            transform(
                _volumes_with_policy("min"),
                lambda volume: greatest(volume["min_mib"], lit(0)),
            )
        ),
        whole_disks=F.slice(_volumes_with_policy("full-disk"), 1, 1),
        sharers=_volumes_with_policy("all"),
    )
    min_ends = col("min_ends")
    capacity = element_at("disk_ends", -1)
    allocated = least(element_at(min_ends, -1), capacity)
    next_disk_start = array_min(F.filter("disk_ends", lambda end: end >= allocated))
    shared_end = when(F.size("whole_disks") > 0, next_disk_start).otherwise(capacity)
    extents = concat(
        transform(
            _volumes_with_policy("min"),
            lambda volume, i: _volume_extent(volume, min_ends[i], min_ends[i + 1]),
        ),
        transform(
            "whole_disks",
            lambda volume: _volume_extent(volume, col("shared_end"), capacity),
        ),
        transform("sharers", _equal_share_extent),
    )
    return (
        with_computed(node_offsets, shared_start=allocated, shared_end=shared_end)
        .select("id", "disks", "disk_ends", inline(extents))
        .select("*", posexplode("disks.name").alias("index", "disk"))
        .selectExpr(
            "id AS node_id",
            "index + 1 AS disk_no",
            "volume",
            "disk",
            "least(end, disk_ends[index + 1]) - greatest(start, disk_ends[index]) AS size_mib",
        )
        .where("size_mib > 0")
    )


def requested_sizes(requests: DataFrame) -> DataFrame:
    """Return the latest requested size for each ``(node_id, disk, volume)``."""
    body = json_values.decode(
        "body", "array<struct<disk: string, volume: string, size_mib: bigint>>"
    )
    sizes = (
        filter_accepted_requests(requests, "PUT", "/api/nodes/ID/disks")
        .select("url_id", "ts", "seq", posexplode(body).alias("position", "item"))
        .selectExpr(
            "url_id AS node_id",
            "ts",
            "seq",
            "position",
            "item.disk",
            "item.volume",
            "item.size_mib AS requested",
        )
    )
    return get_latest_per_key(
        sizes.where("requested >= 0"),
        ["node_id", "disk", "volume"],
        ["ts", "seq", "position"],
    )


def storage_summary(nodes: DataFrame, resizes: DataFrame) -> DataFrame:
    """Return each stored volume's size after resizing, with the derived root and image cache sizes."""
    effective_size = coalesce("requested", "stored")
    cache_bytes = divide_floor(col("size_mib").cast(BIG_INTEGER) * 2**20, 10)
    return (
        select_with_key(
            nodes,
            "node_id",
            swap_size("meta.memory.total").alias("swap"),
            inline("volumes"),
        )
        .where("disk IS NOT NULL AND volume IS NOT NULL")
        .groupBy("node_id", "disk", "volume")
        .agg(
            F.sum(or_default("size_mib", 0)).alias("stored"),
            F.max("swap").alias("swap"),
        )
        .join(resizes, ["node_id", "disk", "volume"], "left")
        .groupBy("node_id", "volume", "swap")
        .agg(
            F.sum(effective_size).alias("size_mib"),
            count_if(effective_size > 0).cast("int").alias("disks"),
            (count("requested") > 0).alias("resized"),
        )
        .withColumn("root_mib", expr("if(volume = 'os', size_mib - swap, NULL)"))
        .withColumn(
            "cache_bytes",
            when(
                col("volume") == "image",
                greatest(cache_bytes, lit(MIN_IMAGE_CACHE_BYTES)),
            ),
        )
        .drop("swap")
    )


def audit_disks(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return violations for cluster nodes whose disks or stored layout do not meet their role requirements."""

    def build_violations(rule: str, subjects: Column) -> Column:
        return transform(
            or_empty(subjects),
            lambda subject: struct(lit(rule).alias("rule"), subject.alias("subject")),
        )

    def violation_if(rule: str, condition: Column) -> Column:
        return build_violations(rule, when(condition, lit([""])))

    def sum_stored_sizes(field: str, name: Column) -> Column:
        return total(
            F.filter("volumes", lambda part: part[field] == name)["size_mib"],
            BIG_INTEGER,
        )

    def is_overallocated(name: Column) -> Column:
        return sum_stored_sizes("disk", name) > total(
            F.filter("disks", lambda disk: disk["name"] == name)["mib"]
        )

    reserved_space = (BOOT_RECORD + BOOT_PARTITION) * count_where(
        "disks", lambda disk: disk["mib"] >= 1
    )
    undersized = F.filter(
        "demands",
        lambda volume: sum_stored_sizes("volume", volume["volume"]) < volume["min_mib"],
    )
    os_disks = sorted_set(
        F.filter(
            "volumes", lambda part: (part["volume"] == "os") & (part["size_mib"] > 0)
        )["disk"]
    )
    layout_violations = concat(
        build_violations(
            "overfull_disk", F.filter(sorted_set("disks.name"), is_overallocated)
        ),
        build_violations("below_minimum", undersized["volume"]),
        violation_if(
            "os_split", (lower("operating_system") == "ubuntu") & (F.size(os_disks) > 1)
        ),
    )
    disk_violations = concat(
        violation_if(
            "too_small", total("disks.mib") < reserved_space + total("demands.min_mib")
        ),
        or_empty(when(F.size(items("volumes")) > 0, layout_violations)),
    )
    violations = when(F.size("disks") > 0, disk_violations).otherwise(
        violation_if("no_disk", lit(True))
    )
    return select_with_key(
        with_volume_requirements(nodes, clusters, releases).where("in_cluster"),
        "node_id",
        inline(violations),
        "cluster_id",
    )
