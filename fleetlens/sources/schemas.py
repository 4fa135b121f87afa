"""Explicit schemas for the fleet tables. Readers never use schema inference."""

HARDWARE_SCHEMA = """struct<
    cpu: struct<total: int, real: int, spec: array<struct<model: string, frequency: int>>>,
    memory: struct<total: bigint, slots: int, devices: array<struct<size: bigint, type: string>>>,
    disks: array<struct<name: string, model: string, size: bigint>>,
    interfaces: array<struct<
        name: string, mac: string, ip: string, state: string, current_speed: int, max_speed: int>>,
    system: struct<manufacturer: string, product: string, serial: string>>"""

TABLE_SCHEMAS = {
    "releases": """
        id bigint, name string, version string, operating_system string,
        can_update_from_versions array<string>, defaults string,
        roles array<struct<
            name: string, conflicts: array<string>, update_required: array<string>,
            update_once: array<string>, has_primary: boolean, depends: string,
            limits: array<struct<condition: string, min: int, max: int, recommended: int>>,
            volumes: array<struct<volume: string, type: string, policy: string, min_mib: bigint>>>>""",
    "clusters": """
        id bigint, name string, release_id bigint, pending_release_id bigint, mode string, status string,
        net_provider string, cluster_type int, default_group_id bigint,
        base_attrs string, editable_attrs string, replaced_info string,
        net_config struct<
            floating_ranges: array<struct<first: string, last: string>>, dns_nameservers: array<string>,
            segmentation_type: string, vlan_lo: int, vlan_hi: int, gre_lo: int, gre_hi: int,
            internal_cidr: string, internal_gateway: string, net_manager: string,
            fixed_cidr: string, fixed_vlan_start: int, fixed_size: int, fixed_amount: int>""",
    "networks": """
        id bigint, cluster_id bigint, group_id bigint, name string, cidr string, gateway string,
        vlan_start int, notation string, use_gateway boolean, assign_vip boolean, map_priority int,
        dedicated_nic boolean, uses_vlan_range boolean,
        ip_ranges array<struct<first: string, last: string>>, vips array<string>""",
    "nodes": f"""
        id bigint, cluster_id bigint, group_id bigint, name string, fqdn string, mac string, ip string,
        power_ip string, node_type int, status string, error_type string, error_msg string, online boolean,
        progress int, pending_addition boolean, pending_deletion boolean,
        roles array<string>, pending_roles array<string>, primary_roles array<string>,
        last_seen timestamp, kernel_params string, replaced_info string, meta {HARDWARE_SCHEMA},
        interfaces array<struct<
            id: bigint, type: string, name: string, mac: string, ip: string, current_speed: int, mtu: int,
            pxe: boolean, bond_id: bigint, bond_mode: string, network_ids: array<bigint>>>,
        leases array<struct<network_id: bigint, ip: string>>,
        volumes array<struct<disk: string, volume: string, size_mib: bigint>>""",
    "roster": """
        id bigint, sheet string, name string, ip string, mp_ip string, cabinet string, room string,
        power_status int, mac string, use_type int""",
    "deploy_steps": """
        cluster_id bigint, step_no int, step string, type string, roles array<string>, requires array<string>,
        required_for array<string>, in_groups array<string>, member_steps array<string>,
        stage string, strategy string, amount int""",
    "tasks": """
        id bigint, parent_id bigint, cluster_id bigint, name string, status string, progress int,
        weight double, message string, ts timestamp, node_ids array<bigint>, payload string""",
    "task_messages": "seq bigint, ts timestamp, task_id bigint, method string, node_id bigint, payload string",
    "agent_reports": """
        seq bigint, ts timestamp, mac string, ip string, status string, meta string,
        facts struct<
            manufacturer: string, serial: string, mem_total: string, dmi: string,
            nics: array<struct<name: string, type: string, mac: string, speed: string>>,
            blocks: array<struct<
                name: string, major: int, devpath: string, removable: string, vendor: string,
                sectors: bigint, block_size: int>>>""",
    "api_requests": """
        seq bigint, ts timestamp, end_ts timestamp, method string, url string, token string, body string,
        status string, response string, acks array<string>""",
    "fixture_records": "seq bigint, record string",
    "log_lines": "folder string, source string, line_no bigint, received_at timestamp, line string",
    "deployment_overrides": "id bigint, cluster_id bigint, upload_no int, document string",
}

# Tables that hold the fleet's current state, as opposed to its event history.
STATE_TABLES = (
    "releases",
    "clusters",
    "networks",
    "nodes",
    "roster",
    "deploy_steps",
    "tasks",
)
