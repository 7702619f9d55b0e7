WITH latest AS (
    SELECT folder, valid_json(body) AS doc FROM saved_audits
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY saved_at DESC, audit_id DESC) = 1
), lists AS (
    SELECT folder, 'owner' AS kind, json_extract(doc, '$.varias_asesores[*]') AS items FROM latest
    UNION ALL
    SELECT folder, 'tag', json_extract(doc, '$.etiquetas_asesores[*]') FROM latest
    UNION ALL
    SELECT folder, 'dropped', json_extract(doc, '$.dictamen_posterior_al_corte.leads[*]') FROM latest
), entries AS (
    SELECT *, try_cast(item ->> 'lead' AS BIGINT) AS lead_id
    FROM (SELECT folder, kind, generate_subscripts(items, 1) AS place, unnest(items) AS item
          FROM lists)
    WHERE regexp_full_match(json_extract(item, 'lead')::VARCHAR, '-?\d+|"\d+"')
      AND lead_id IS NOT NULL AND (kind <> 'owner' OR (item ->> 'asignado') <> '')
    QUALIFY place = max(place) OVER (PARTITION BY folder, kind, lead_id)
), tags AS (
    SELECT *, generate_subscripts(json_extract(item, '$.asesores[*]'), 1) AS tag_no,
           unnest(json_extract(item, '$.asesores[*]')) AS tag
    FROM entries
    WHERE kind = 'tag'
)
SELECT folder, kind, lead_id, tag ->> 'asesor' AS advisor,
       try_strptime(tag ->> 'fecha_etiqueta', '%Y-%m-%dT%H:%M:%S') AS tagged_ts,
       item ->> 'buzon' AS mailbox
FROM tags
WHERE advisor IS NOT NULL
QUALIFY tag_no = max(tag_no) OVER (PARTITION BY folder, lead_id, advisor)
UNION ALL
SELECT folder, kind, lead_id, if(kind = 'owner', item ->> 'asignado', ''), NULL, NULL
FROM entries
WHERE kind <> 'tag'
