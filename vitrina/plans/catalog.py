"""Every job by name, and the reference SQL that states its result.

``JOBS[name](spark, folder)`` runs a job over the extract in ``folder`` and
returns its result DataFrame.  ``REFERENCE_SQL[name]`` is an independent DuckDB
statement of the same result over the base tables (registered as views under
their own names); the tests compare the two.
"""

from __future__ import annotations

from vitrina.plans import (app, assortment, audit, client, employee, inventory, loyalty, nightly, purchase,
                           sales, star)

JOBS = {
    "sales_detail": sales.sales_detail,
    "sales_page": sales.sales_page,
    "sales_filtered": sales.sales_filtered,
    "sales_bounds": sales.sales_bounds,
    "sales_options": sales.sales_options,
    "sales_kpis": sales.sales_kpis,
    "sales_kpis_formatted": sales.sales_kpis_formatted,
    "sales_by_month": sales.sales_by_month,
    "sales_top_products": sales.sales_top_products,
    "sales_by_payment": sales.sales_by_payment,
    "sales_by_card": sales.sales_by_card,
    "sales_product_month": sales.sales_product_month,
    "sales_kpis_per_sale": sales.sales_kpis_per_sale,
    "star_detail": star.star_detail,
    "star_page": star.star_page,
    "star_filtered": star.star_filtered,
    "star_options": star.star_options,
    "star_kpis": star.star_kpis,
    "star_by_timestamp": star.star_by_timestamp,
    "star_by_month": star.star_by_month,
    "star_top_products": star.star_top_products,
    "star_by_brand": star.star_by_brand,
    "star_by_category": star.star_by_category,
    "star_top_clients": star.star_top_clients,
    "star_by_gender": star.star_by_gender,
    "star_top_cities": star.star_top_cities,
    "star_by_branch": star.star_by_branch,
    "star_by_payment": star.star_by_payment,
    "star_payment_month": star.star_payment_month,
    "star_by_weekday": star.star_by_weekday,
    "star_by_quarter": star.star_by_quarter,
    "star_branch_month": star.star_branch_month,
    "export_csv": star.export_csv,
    "client_detail": client.client_detail,
    "client_detail_reduced": client.client_detail_reduced,
    "client_page": client.client_page,
    "client_filtered": client.client_filtered,
    "client_bounds": client.client_bounds,
    "client_options": client.client_options,
    "client_kpis": client.client_kpis,
    "client_kpis_reduced": client.client_kpis_reduced,
    "client_count_approx": client.client_count_approx,
    "client_by_city": client.client_by_city,
    "client_by_city_approx": client.client_by_city_approx,
    "client_by_level": client.client_by_level,
    "client_by_gender": client.client_by_gender,
    "client_registrations_month": client.client_registrations_month,
    "client_top_by_purchases": client.client_top_by_purchases,
    "client_best_buyers": client.client_best_buyers,
    "client_points_ranking": client.client_points_ranking,
    "client_city_summary": client.client_city_summary,
    "client_directory": client.client_directory,
    "purchase_detail": purchase.purchase_detail,
    "purchase_page": purchase.purchase_page,
    "purchase_filtered": purchase.purchase_filtered,
    "purchase_options": purchase.purchase_options,
    "purchase_kpis": purchase.purchase_kpis,
    "purchase_by_timestamp": purchase.purchase_by_timestamp,
    "purchase_histogram": purchase.purchase_histogram,
    "purchase_top_products": purchase.purchase_top_products,
    "purchase_net_quantiles": purchase.purchase_net_quantiles,
    "purchase_export": purchase.purchase_export,
    "inventory_page": inventory.inventory_page,
    "inv_options": inventory.inv_options,
    "inv_kpis": inventory.inv_kpis,
    "inv_low_stock": inventory.inv_low_stock,
    "inv_stock_by_brand": inventory.inv_stock_by_brand,
    "inv_status": inventory.inv_status,
    "inv_price_by_category": inventory.inv_price_by_category,
    "inv_by_provider": inventory.inv_by_provider,
    "inv_timeline": inventory.inv_timeline,
    "inv_timeline_rejects": inventory.inv_timeline_rejects,
    "inv_search": inventory.inv_search,
    "inv_scaled": inventory.inv_scaled,
    "inv_top_stock": inventory.inv_top_stock,
    "inv_top_value": inventory.inv_top_value,
    "inv_top_count": inventory.inv_top_count,
    "inv_movements": inventory.inv_movements,
    "employee_page": employee.employee_page,
    "emp_kpis": employee.emp_kpis,
    "emp_by_branch": employee.emp_by_branch,
    "emp_by_state": employee.emp_by_state,
    "emp_durations": employee.emp_durations,
    "emp_search": employee.emp_search,
    "emp_top_branches": employee.emp_top_branches,
    "emp_top_states": employee.emp_top_states,
    "emp_top_shifts": employee.emp_top_shifts,
    "shop_app": app.shop_app,
    "star_branch_share": star.star_branch_share,
    "client_page_reduced": client.client_page_reduced,
    "client_charts_reduced": client.client_charts_reduced,
    "client_rfm": loyalty.client_rfm,
    "client_retention": loyalty.client_retention,
    "product_companions": assortment.product_companions,
    "product_forecast": assortment.product_forecast,
    "shop_audit": audit.shop_audit,
    "sales_nightly_load": nightly.sales_nightly_load,
    "membership_months": loyalty.membership_months,
    "promotion_effect": loyalty.promotion_effect,
    "product_catalogue": assortment.product_catalogue,
    "invoice_products": assortment.invoice_products,
}

REFERENCE_SQL = {
    "sales_detail": sales.SALES_DETAIL_SQL,
    "sales_page": sales.SALES_PAGE_SQL,
    "sales_filtered": sales.SALES_FILTERED_SQL,
    "sales_bounds": sales.SALES_BOUNDS_SQL,
    "sales_options": sales.SALES_OPTIONS_SQL,
    "sales_kpis": sales.SALES_KPIS_SQL,
    "sales_by_month": sales.SALES_BY_MONTH_SQL,
    "sales_top_products": sales.SALES_TOP_PRODUCTS_SQL,
    "sales_by_payment": sales.SALES_BY_PAYMENT_SQL,
    "sales_by_card": sales.SALES_BY_CARD_SQL,
    "sales_product_month": sales.SALES_PRODUCT_MONTH_SQL,
    "sales_kpis_per_sale": sales.SALES_KPIS_PER_SALE_SQL,
    "star_detail": star.STAR_DETAIL_SQL,
    "star_page": star.STAR_PAGE_SQL,
    "star_filtered": star.STAR_FILTERED_SQL,
    "star_options": star.STAR_OPTIONS_SQL,
    "star_kpis": star.STAR_KPIS_SQL,
    "star_by_timestamp": star.STAR_BY_TIMESTAMP_SQL,
    "star_by_month": star.STAR_BY_MONTH_SQL,
    "star_top_products": star.STAR_TOP_PRODUCTS_SQL,
    "star_by_brand": star.STAR_BY_BRAND_SQL,
    "star_by_category": star.STAR_BY_CATEGORY_SQL,
    "star_top_clients": star.STAR_TOP_CLIENTS_SQL,
    "star_by_gender": star.STAR_BY_GENDER_SQL,
    "star_top_cities": star.STAR_TOP_CITIES_SQL,
    "star_by_branch": star.STAR_BY_BRANCH_SQL,
    "star_by_payment": star.STAR_BY_PAYMENT_SQL,
    "star_payment_month": star.STAR_PAYMENT_MONTH_SQL,
    "star_by_weekday": star.STAR_BY_WEEKDAY_SQL,
    "star_by_quarter": star.STAR_BY_QUARTER_SQL,
    "star_branch_month": star.STAR_BRANCH_MONTH_SQL,
    "export_csv": star.EXPORT_CSV_SQL,
    "client_detail": client.CLIENT_DETAIL_SQL,
    "client_detail_reduced": client.CLIENT_DETAIL_REDUCED_SQL,
    "client_page": client.CLIENT_PAGE_SQL,
    "client_filtered": client.CLIENT_FILTERED_SQL,
    "client_bounds": client.CLIENT_BOUNDS_SQL,
    "client_options": client.CLIENT_OPTIONS_SQL,
    "client_kpis": client.CLIENT_KPIS_SQL,
    "client_kpis_reduced": client.CLIENT_KPIS_REDUCED_SQL,
    "client_by_city": client.CLIENT_BY_CITY_SQL,
    "client_by_level": client.CLIENT_BY_LEVEL_SQL,
    "client_by_gender": client.CLIENT_BY_GENDER_SQL,
    "client_registrations_month": client.CLIENT_REGISTRATIONS_MONTH_SQL,
    "client_top_by_purchases": client.CLIENT_TOP_BY_PURCHASES_SQL,
    "client_best_buyers": client.CLIENT_BEST_BUYERS_SQL,
    "client_points_ranking": client.CLIENT_POINTS_RANKING_SQL,
    "client_city_summary": client.CLIENT_CITY_SUMMARY_SQL,
    "purchase_detail": purchase.PURCHASE_DETAIL_SQL,
    "purchase_page": purchase.PURCHASE_PAGE_SQL,
    "purchase_filtered": purchase.PURCHASE_FILTERED_SQL,
    "purchase_options": purchase.PURCHASE_OPTIONS_SQL,
    "purchase_kpis": purchase.PURCHASE_KPIS_SQL,
    "purchase_by_timestamp": purchase.PURCHASE_BY_TIMESTAMP_SQL,
    "purchase_histogram": purchase.PURCHASE_HISTOGRAM_SQL,
    "purchase_top_products": purchase.PURCHASE_TOP_PRODUCTS_SQL,
    "purchase_export": purchase.PURCHASE_EXPORT_SQL,
    "inventory_page": inventory.INVENTORY_PAGE_SQL,
    "inv_options": inventory.INV_OPTIONS_SQL,
    "inv_kpis": inventory.INV_KPIS_SQL,
    "inv_low_stock": inventory.INV_LOW_STOCK_SQL,
    "inv_stock_by_brand": inventory.INV_STOCK_BY_BRAND_SQL,
    "inv_status": inventory.INV_STATUS_SQL,
    "inv_price_by_category": inventory.INV_PRICE_BY_CATEGORY_SQL,
    "inv_by_provider": inventory.INV_BY_PROVIDER_SQL,
    "inv_timeline": inventory.INV_TIMELINE_SQL,
    "inv_timeline_rejects": inventory.INV_TIMELINE_REJECTS_SQL,
    "inv_search": inventory.INV_SEARCH_SQL,
    "inv_scaled": inventory.INV_SCALED_SQL,
    "inv_top_stock": inventory.INV_TOP_STOCK_SQL,
    "inv_top_value": inventory.INV_TOP_VALUE_SQL,
    "inv_top_count": inventory.INV_TOP_COUNT_SQL,
    "inv_movements": inventory.INV_MOVEMENTS_SQL,
    "employee_page": employee.EMPLOYEE_PAGE_SQL,
    "emp_kpis": employee.EMP_KPIS_SQL,
    "emp_by_branch": employee.EMP_BY_BRANCH_SQL,
    "emp_by_state": employee.EMP_BY_STATE_SQL,
    "emp_durations": employee.EMP_DURATIONS_SQL,
    "emp_search": employee.EMP_SEARCH_SQL,
    "emp_top_branches": employee.EMP_TOP_BRANCHES_SQL,
    "emp_top_states": employee.EMP_TOP_STATES_SQL,
    "emp_top_shifts": employee.EMP_TOP_SHIFTS_SQL,
    "shop_app": app.SHOP_APP_SQL,
    "star_branch_share": star.STAR_BRANCH_SHARE_SQL,
    "client_page_reduced": client.CLIENT_PAGE_REDUCED_SQL,
    "client_charts_reduced": client.CLIENT_CHARTS_REDUCED_SQL,
    "client_rfm": loyalty.CLIENT_RFM_SQL,
    "client_retention": loyalty.CLIENT_RETENTION_SQL,
    "product_companions": assortment.PRODUCT_COMPANIONS_SQL,
    "shop_audit": audit.SHOP_AUDIT_SQL,
    "sales_nightly_load": nightly.SALES_NIGHTLY_LOAD_SQL,
    "membership_months": loyalty.MEMBERSHIP_MONTHS_SQL,
    "promotion_effect": loyalty.PROMOTION_EFFECT_SQL,
    "product_catalogue": assortment.PRODUCT_CATALOGUE_SQL,
    "invoice_products": assortment.INVOICE_PRODUCTS_SQL,
}
