SELECT e.*, total_amount AS won_amount FROM build_reports_live e JOIN amount_by_advisor
           USING (advisor)
