WITH spellings (field, headers, is_required) AS (
    VALUES ('lead_id', ['LEAD', 'LEAD ID', 'LEAD_ID'], true),
           ('created_ts', ['CREACION', 'FECHA CREACION DE LEAD', 'creacion_de_lead'], false),
           ('prev_stage', ['ETAPA ANTERIOR', 'ETAPA_ANTERIOR'], true),
           ('stage', ['ETAPA NUEVA', 'ETAPA_NUEVA'], true),
           ('event_ts', ['FECHA EVENTO', 'FECHA'], true),
           ('funnel', ['EMBUDO'], false),
           ('tags_text', ['ETIQUETAS'], false),
           ('mailbox', ['BUZON'], false),
           ('business_status', ['ESTATUS DE NEGOCIO'], true),
           ('ruling_date', ['FECHA DICTAMEN'], true),
           ('amount', ['MONTO OTORGADO'], false),
           ('loss_reason', ['MOTIVO LEAD PERDIDO'], false)
), bound AS (
    SELECT file_id, field, is_required, min(col_no) AS col_no
    FROM (SELECT file_id, generate_subscripts(cells, 1) AS col_no, unnest(cells) AS cell
          FROM saved_sheets WHERE sheet = 'HISTORIAL' AND row_no = 1)
    JOIN spellings ON list_contains(headers, cell.text)
    GROUP BY ALL
), named AS (
    SELECT file_id, row_no,
           map(list(field), list({kind: cells[col_no].kind, text: nullif(cells[col_no].text, '')}))
               AS cell
    FROM saved_sheets JOIN bound USING (file_id)
    WHERE sheet = 'HISTORIAL' AND row_no > 1
    GROUP BY file_id, row_no
    HAVING count_if(is_required) = 6
)
SELECT file_id, row_no, whole_number(trimmed(cell['lead_id'].text)) AS lead_id,
       cell_time(cell['created_ts']) AS created_ts, cell['prev_stage'].text AS prev_stage,
       cell['stage'].text AS stage, cell_time(cell['event_ts']) AS event_ts,
       cell['funnel'].text AS funnel,
       cell['tags_text'].text AS tags_text, cell['mailbox'].text AS mailbox,
       cell['business_status'].text AS business_status,
       cell_time(cell['ruling_date'])::DATE AS ruling_date,
       money(cell['amount'].text) AS amount, cell['loss_reason'].text AS loss_reason
FROM named
