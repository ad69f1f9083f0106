"""Shop URLs used in funnel, goal and basket analysis."""

HOME_URL = "/"
ARTICLE_PREFIX = "/article/"
BASKET_URL = "/basket"
PAY_URL = "/pay"
PAID_URL = "/pay/done"
