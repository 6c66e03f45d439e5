-- Units with their charity setting and feature flags.
WITH units AS (
    SELECT *, coalesce([s.settingid FOR s IN settings IF s.booleanvalue], []) AS switched_on FROM current_units
)
SELECT id, unitname, unitstatus, active, isdeleted, timezone, cep_subscriptions,
    try_cast(doc ->> 'roundUpForCharity' AS boolean) AS roundupforcharity,
    list_contains(switched_on, 'ost-ecm') AS is_ecm_enabled,
    list_contains(switched_on, 'ost-cep') AS is_cep_enabled,
    list_contains(switched_on, 'ost-concessionaire') AS is_concessionaire_enabled,
    list_contains(switched_on, 'ost-smart_upsells') AS is_smart_upsells_enabled,
    list_contains(switched_on, 'ost-feedback_survey') AS is_feedback_survey_enabled,
    list_contains(switched_on, 'ost-digital_menu_board') AS is_digital_menu_board_enabled,
    list_contains(switched_on, 'ost-digital_menu_default_format') AS is_digital_menu_default_format_enabled
FROM units LEFT JOIN (SELECT * FROM settings_documents WHERE feed = 'kiosk_config' AND is_newest) ON ownerid = id
