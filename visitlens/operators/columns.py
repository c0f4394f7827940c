"""Column names of the traffic tables, shared by the operators."""

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"
AT = "created_at"
OID = "order_id"

# Checkout pages in funnel order, with the stem each step's output column uses.
CHECKOUT_STEPS = (
    ("products", "/products"),
    ("mrfuzzy", "/the-original-mr-fuzzy"),
    ("cart", "/cart"),
    ("shipping", "/shipping"),
    ("billing", "/billing"),
    ("thankyou", "/thank-you-for-your-order"),
)

THANK_YOU = "/thank-you-for-your-order"
