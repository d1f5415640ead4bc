-- uses: validation_report
SELECT gl_company_code, item_category, account_type, common_id_domain, material_group,
       company_code_1, curr_for_min_and_max_amt, asset, deliver_to, asset_company_code,
       company_code_2, min_amt, ship_to, bill_to, company_code_3, map_preferred, activity_number,
       purchase_group, general_ledger, internal_order, network, max_amt, common_id, wbs_element,
       account_category, sub_asset, asset_class
FROM validation_report
WHERE error_columns = repeat('-', 16) AND dflt = 'Yes'
