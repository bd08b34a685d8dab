"""Display labels written into report rows.

The reports speak Czech, the language of the ERP they serve.  Each value can
be overridden by passing another mapping to the report that uses it.
"""

# Attendance reconciliation status: missing leave (imputed), attendance missing, OK.
ATTENDANCE_STATUS = {
    "missing_leave": "CHYBÍ ODCHOD (dopočteno)",
    "missing_attendance": "CHYBÍ DOCHÁZKA",
    "ok": "V pořádku",
}

# Supplier of a ledger posting without an address: unknown supplier.
UNKNOWN_SUPPLIER = "Neznámý dodavatel"

# Account categories: wages, subsidies, other costs.
ACCOUNT_CATEGORY = {
    "wages": "Mzdy",
    "subsidies": "Dotace",
    "other": "Ostatní náklady",
}

# Budget status: not set, exceeded, exhausted, within budget.
BUDGET_STATUS = {
    "unset": "Nenastaveno",
    "exceeded": "Překročeno",
    "exhausted": "Vyčerpáno",
    "within": "V rámci rozpočtu",
}

# Overtime check status: missing return from a tracked break, missing actual leave,
# daily tracked breaks exceed the overtime, OK.
OVERTIME_STATUS = {
    "missing_return": "Chybí návrat ze sledované přestávky",
    "missing_leave": "Chybí skutečný odchod",
    "breaks_exceed": "Denní sledované přestávky převyšují přesčas",
    "ok": "OK",
}

# Workplace of a stage without a group or shortcut: other.
OTHER_WORKPLACE = "Ostatní"

# How a work record's batch was tied to a sales order, by priority 1 to 6: direct link,
# production follow-up (2 and 3), planning, bill of materials plus plan, estimate by bill
# of materials and time.
ASSIGNMENT_TYPE = {
    1: "Přímá vazba",
    2: "Výrobní návaznost",
    3: "Výrobní návaznost",
    4: "Plánování",
    5: "Kusovník + plán",
    6: "Odhad podle kusovníku a času",
}

# Month label of the per-year subtotal row in transfer reports: total for the year.
YEAR_TOTAL = "CELKEM ZA ROK"
