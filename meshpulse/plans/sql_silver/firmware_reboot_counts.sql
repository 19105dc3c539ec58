SELECT tenant_id, firmware_version, count(*)::BIGINT AS reboot_count
FROM silver WHERE reboot_flag AND event_date >= '2026-03-02' GROUP BY tenant_id, firmware_version
