-- Bronze rows of every tenant but tenant_c (NULL and other spellings kept).
SELECT * FROM telemetry_events WHERE tenant_id IS DISTINCT FROM 'tenant_c'
