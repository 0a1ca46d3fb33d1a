"""Column definitions and mappings between source headers, internal column names and report headings."""

# Each listing is fetched twice, once per field group. Both groups include the name and the quote measures.
FUNDAMENTALS = 1
VALUATIONS = 2
QUOTE_MEASURES = ("price", "change_abs", "change_pct")
FIELD_GROUPS = {
    FUNDAMENTALS: (
        "revenue",
        "operating_profit",
        "net_income",
        "total_assets",
        "total_debt",
        "dividend",
    ),
    VALUATIONS: ("market_cap", "per", "pbr", "volume", "listed_shares_k"),
}
LISTING_MEASURES = (
    QUOTE_MEASURES + FIELD_GROUPS[FUNDAMENTALS] + FIELD_GROUPS[VALUATIONS]
)

# Listing page headers that must match exactly.
EXACT_HEADERS = {
    "name": "종목명",
    "price": "현재가",
    "change_abs": "전일비",
    "change_pct": "등락률",
    "revenue": "매출액",
    "operating_profit": "영업이익",
    "net_income": "당기순이익",
    "market_cap": "시가총액",
    "per": "PER",
    "pbr": "PBR",
    "volume": "거래량",
    "listed_shares_k": "상장주식수",
}

# Headers matched by substring because their wording varies.
PARTIAL_HEADERS = {
    "total_assets": "자산총계",
    "total_debt": "부채총계",
    "dividend": "배당금",
}

# Zero-based cell index of each field in an investor-flow table row.
FLOW_CELLS = {"date_text": 0, "inst_net": 5, "foreign_net": 6, "foreign_ratio": 8}
FLOW_MEASURES = ("inst_net", "foreign_net", "foreign_ratio")

# Headers of a treasury-share file.
TREASURY_HEADERS = {
    "code": "종목코드",
    "treasury_shares": "자기주식수(D)",
    "issued_shares": "총발행주식수(C)",
}

# Measures whose cells may contain a percent sign.
PERCENT_MEASURES = ("change_pct", "foreign_ratio", "per", "pbr")

RATIOS = ("dividend_yield", "operating_margin", "debt_ratio", "treasury_ratio")

# Report columns and their headings, in display order.
DISPLAY_HEADINGS = {
    "name": "종목명",
    "price": "현재가",
    "change_abs": "전일비",
    "change_pct": "등락률",
    "inst_net": "기관 순매매량",
    "foreign_net": "외국인 순매매량",
    "foreign_ratio": "외국인 보유율(%)",
    "market_cap": "시가총액",
    "revenue": "매출액",
    "operating_profit": "영업이익",
    "operating_margin": "영업이익률(%)",
    "net_income": "당기순이익",
    "debt_ratio": "부채비율",
    "per": "PER",
    "pbr": "PBR",
    "dividend": "보통주배당금(원)",
    "dividend_yield": "배당수익률",
    "volume": "거래량",
    "listed_shares_k": "상장주식수(천주)",
    "treasury_ratio": "자사주 비율(%)",
}
DISPLAY_COLUMNS = tuple(DISPLAY_HEADINGS)
DISPLAY_MEASURES = DISPLAY_COLUMNS[1:]

# Displayed as truncated integers, with a dash for zero.
AMOUNT_COLUMNS = (
    "price",
    "market_cap",
    "revenue",
    "operating_profit",
    "net_income",
    "dividend",
    "volume",
    "listed_shares_k",
)
# Displayed with a sign and a colour.
NET_FLOW_COLUMNS = ("inst_net", "foreign_net")

# Columns that support range filters in a screen.
RANGE_METRICS = (
    "price",
    "market_cap",
    "operating_profit",
    "operating_margin",
    "per",
    "pbr",
    "debt_ratio",
    "dividend_yield",
    "foreign_ratio",
    "treasury_ratio",
)
