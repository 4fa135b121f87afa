import re

from tests.brute_force.terms import (
    MISSING,
    get,
    group,
    holds,
    items,
    leaves,
    merge,
    natural,
    filter_dicts,
    readable,
    register_expected,
    strict_equals,
    get_typed,
)

LEAVES_SCHEMA = "cluster_id bigint, path string, value_json string"


@register_expected(LEAVES_SCHEMA)
def settings_merge(t):
    editable = {
        cluster.id: readable(cluster.editable_attrs) or {} for cluster in t.clusters
    }
    for _, cluster_id, body in t.requests("PATCH", "/api/clusters/ID/attributes"):
        editable[cluster_id] = merge(
            editable.get(cluster_id), get_typed(body, "editable", dict) or {}
        )
    for cluster in t.clusters:
        yield from (
            (cluster.id, *leaf)
            for leaf in leaves(
                merge(readable(cluster.base_attrs) or {}, editable[cluster.id])
            )
        )


@register_expected(LEAVES_SCHEMA)
def effective_settings(t):
    for cluster in t.clusters:
        root = merge(
            readable(cluster.base_attrs) or {}, readable(cluster.editable_attrs) or {}
        )
        for section in filter_dicts(list(root.values())):
            section.update(
                {key: get(value, "value", value) for key, value in section.items()}
            )
        if isinstance(root.get("common"), dict):
            root.update(root.pop("common"))
        if isinstance(root.get("additional_components"), dict):
            for name, enabled in root.pop("additional_components").items():
                if isinstance(enabled, bool):
                    root[name] = (
                        get_typed({"member": root.get(name)}, "member", dict) or {}
                    ) | {"enabled": enabled}
        yield from ((cluster.id, *leaf) for leaf in leaves(root))


def expanded_defaults(release, **extra_context):
    context = {"MASTER_IP": "10.0.0.2", "DOMAIN": "fleet.test", **extra_context}
    context |= {"VERSION": release.version, "OS": release.operating_system.lower()}

    def expand(value):
        if isinstance(value, str):
            return re.sub(
                r"\{([A-Z_]+)\}", lambda match: context.get(match[1], match[0]), value
            )
        if isinstance(value, list):
            return list(map(expand, value))
        if not isinstance(value, dict):
            return value
        if "generator" not in value:
            return {
                key: item if key == "regex" else expand(item)
                for key, item in value.items()
            }
        argument = get_typed(value, "generator_arg", str)
        address = (
            context["MASTER_IP"] if argument in ("admin", "master") else "127.0.0.1"
        )
        results = {
            "ip": address,
            "identical": argument,
            "from_settings": context.get(argument),
        }
        return results.get(get_typed(value, "generator", str))

    expanded = expand(readable(release.defaults))
    return expanded if isinstance(expanded, dict) else {}


@register_expected(LEAVES_SCHEMA)
def settings_template_expansion(t):
    for cluster in t.clusters:
        if release := t.by_id("releases").get(cluster.release_id):
            expanded = expanded_defaults(
                release, CLUSTER_ID=str(cluster.id), CLUSTER_NAME=cluster.name
            )
            yield from ((cluster.id, *leaf) for leaf in leaves(expanded))


@register_expected("cluster_id bigint, rule string, holds boolean")
def condition_evaluation(t):
    def equals(settings, path, literal):
        value = get(settings, f"{path}.value", MISSING)
        return None if value is MISSING else strict_equals(value, literal)

    for cluster in t.clusters:
        settings = readable(cluster.editable_attrs)
        ceph_flags = [
            equals(settings, f"storage.{name}", True)
            for name in ("volumes_ceph", "images_ceph")
        ]
        kernel = get(settings, "kernel_params.kernel.value")
        yield cluster.id, "debug_in_ha", cluster.mode != "multinode" and equals(
            settings, "common.debug", True
        )
        yield cluster.id, "any_ceph", (
            True if any(ceph_flags) else None if None in ceph_flags else False
        )
        yield cluster.id, "no_log_server", equals(
            settings, "syslog.syslog_server", None
        )
        yield cluster.id, "two_replicas", equals(settings, "storage.osd_pool_size", "2")
        yield cluster.id, "plain_elevator", (
            "bfq" not in kernel if isinstance(kernel, (str, list)) else None
        )


@register_expected(
    "cluster_id bigint, setting_group string, setting string, value string, error string"
)
def settings_audit(t):
    def violates_pattern(pattern, value):
        try:
            return not re.search(pattern, value)
        except re.error:
            return False

    for cluster in t.clusters:
        settings = readable(cluster.editable_attrs) or {}
        for name, section in settings.items():
            if (
                not isinstance(section, dict)
                or get(section, "metadata.enabled") is False
            ):
                continue
            for key, setting in section.items():
                value, pattern = get_typed(setting, "value", str), get_typed(
                    setting, "regex.source", str
                )
                conditions = items(get_typed(setting, "restrictions", list)) + items(
                    get_typed(section, "metadata.restrictions", list)
                )
                is_restricted = any(
                    holds(condition, settings) for condition in conditions
                )
                if (
                    value is not None
                    and pattern
                    and not is_restricted
                    and violates_pattern(pattern, value)
                ):
                    yield cluster.id, name, key, value, get_typed(
                        setting, "regex.error", str
                    )


def plugins(t):
    for row in t.fixture_records:
        record = readable(row.record)
        name = get_typed(record, "fields.name", str)
        version = get_typed(record, "fields.version", str)
        if get(record, "model") == "plugin" and None not in (name, version):
            yield name, version, row.seq, filter_dicts(get(record, "fields.releases"))


def newest(records):
    for name, plugin_records in group(records, lambda record: record[0]).items():
        _, version, seq, _ = max(
            plugin_records, key=lambda record: natural(record[1], r"[0-9]+|[^0-9.]+")
        )
        yield name, version, seq, len(plugin_records)


@register_expected("name string, version string, seq bigint, records bigint")
def newest_plugins(t):
    return newest(plugins(t))


@register_expected("cluster_id bigint, name string, version string, records bigint")
def compatible_plugins(t):
    def is_compatible(target, cluster, release):
        os_name = get_typed(target, "os", str)
        modes = get_typed(target, "mode", list) or []
        os_matches = (
            os_name is not None and os_name.lower() == release.operating_system.lower()
        )
        mode_matches = any(
            isinstance(mode, str) and mode in cluster.mode for mode in modes
        )
        return os_matches and target.get("version") == release.version and mode_matches

    records = list(plugins(t))
    for cluster in t.clusters:
        if release := t.by_id("releases").get(cluster.release_id):
            compatible = [
                r
                for r in records
                if any(is_compatible(target, cluster, release) for target in r[3])
            ]
            yield from (
                (cluster.id, name, version, count)
                for name, version, _, count in newest(compatible)
            )


def release_ranks(t):
    ranked = sorted(
        t.releases,
        key=lambda r: (
            r.operating_system != "Ubuntu",
            r.operating_system != "CentOS",
            r.operating_system,
        ),
    )
    ranked.sort(
        key=lambda release: f"{release.version}-".split("-")[1::-1], reverse=True
    )
    for rank, release in enumerate(ranked, 1):
        yield release, rank, (
            release.version.split("-")[1]
            if "-" in release.version
            else {"2014.1": "5.0"}.get(release.version)
        )


def can_upgrade(release, target):
    has_upgrade_path = (
        release.version in target.can_update_from_versions
        or target.version in release.can_update_from_versions
    )
    return release is target or (
        has_upgrade_path and release.operating_system == target.operating_system
    )


@register_expected(
    """cluster_id bigint, target_release_id bigint, is_current boolean, is_pending boolean, release_rank int,
    env_version string"""
)
def cluster_upgrade_paths(t):
    for target, rank, version in release_ranks(t):
        for cluster in t.clusters:
            if (release := t.by_id("releases").get(cluster.release_id)) and can_upgrade(
                release, target
            ):
                yield cluster.id, target.id, release is target, target.id == cluster.pending_release_id, rank, version
