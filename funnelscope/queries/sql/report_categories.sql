SELECT * FROM (VALUES
    (1, 'GANADOS'), (2, 'OFERTA'), (3, 'OFERTA EN ESPERA'), (4, 'DOCUMENTACION'),
    (5, 'CAPTURADO'), (6, 'LEAD PERDIDO'), (7, 'SIN CAPACIDAD'), (8, 'BIMESTRE')
) categories (category_no, category)
