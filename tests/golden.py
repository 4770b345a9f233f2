"""A small hand-worked marketplace, built in the tests (all rows are made up).

Accounts c1..c9 of people u1..u9 cover the cases the mart must get right:
two categories for one account; items x payments within an order; an unpaid
order that still sets the last purchase; duplicates visible only after
cleaning; a cancelled order that counts; a NULL category; a second account
of one person; an unparseable delivery date flagged as delivered; another
state; tied categories; accounts without payment, item or order; a
lower-case state; an unknown product; a NULL payment value.
"""

import datetime as dt

AS_OF = "2018-04-01"

CUSTOMERS = [
    ("c1", "u1", 1234, "  São   Paulo ", "SP"),
    ("c1", "u1", 1234, "sao paulo", "SP"),
    ("c2", "u2", 13450, "Santa Bárbara d´Oeste", "SP"),
    ("c3", "u1", 1234567, "CAMPINAS", "SP"),
    ("c4", "u4", 24000, "Niterói", "RJ"),
    ("c5", "u5", 999, "Itu", "SP"),
    ("c6", "u6", 11000, "Santos", "SP"),
    ("c7", "u7", 12000, "Taubaté", "sp"),
    ("c8", "u8", 14000, None, "SP"),
    ("c9", "u9", 17200, "Jaú", "SP"),
]
CUSTOMERS_SCHEMA = ("customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
                    "customer_city string, customer_state string")

ORDERS = [
    ("o1", "c1", "Delivered", "2018-01-01 23:59:00", "2018-01-01 23:59:30", "2018-01-02 00:00:00",
     "2018-01-02 00:01:00", "2018-01-10 00:00:00"),
    ("o2", "c1", "delivered", "2018-02-01 10:00:00", None, None, "2018-02-05 09:00:00", "2018-02-04 00:00:00"),
    ("o3", "c1", "created", "2018-03-01 08:00:00", None, None, None, "2018-03-20 00:00:00"),
    ("o4", "c2", "CANCELED", "2018-01-10 12:00:00", None, None, None, "2018-01-30 00:00:00"),
    ("o5", "c3", "delivered", "2018-03-10 12:00:00", None, None, "not a date", "2018-03-30 00:00:00"),
    ("o6", "c4", "delivered", "2018-03-20 12:00:00", None, None, "2018-03-30 12:00:00", "2018-04-10 00:00:00"),
    ("o7", "c5", "created", "2018-01-15 12:00:00", None, None, None, "2018-02-01 00:00:00"),
    ("o8", "c6", "created", "2018-01-16 12:00:00", None, None, None, "2018-02-01 00:00:00"),
    ("o9", "c7", "shipped", "2018-03-30 12:00:00", None, None, None, "2018-04-20 00:00:00"),
    ("o10", "c8", "shipped", "2018-03-31 12:00:00", None, None, None, "2018-04-20 00:00:00"),
]
ORDERS_SCHEMA = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
                 "order_approved_at string, order_delivered_carrier_date string, "
                 "order_delivered_customer_date string, order_estimated_delivery_date string")

ITEMS = [
    ("o1", 1, "p1", "s1", "2018-01-05 00:00:00", 10.0, 1.0),
    ("o1", 2, "p1", "s1", "2018-01-05 00:00:00", 10.0, 1.0),
    ("o2", 1, "p2", "s1", "2018-02-03 00:00:00", 10.0, 1.0),
    ("o4", 1, "p3", "s1", "2018-01-12 00:00:00", 10.0, 1.0),
    ("o5", 1, "p1", "s1", "2018-03-12 00:00:00", 10.0, 1.0),
    ("o6", 1, "p1", "s1", "2018-03-22 00:00:00", 10.0, 1.0),
    ("o6", 2, "p2", "s1", "2018-03-22 00:00:00", 10.0, 1.0),
    ("o7", 1, "p1", "s1", "2018-01-17 00:00:00", 10.0, 1.0),
    ("o9", 1, "p2", "s1", "2018-04-01 00:00:00", 10.0, 1.0),
    ("o9", 2, "p404", "s1", "2018-04-01 00:00:00", 10.0, 1.0),
    ("o10", 1, "p2", "s1", "2018-04-02 00:00:00", 10.0, 1.0),
]
ITEMS_SCHEMA = ("order_id string, order_item_id bigint, product_id string, seller_id string, "
                "shipping_limit_date string, price double, freight_value double")

PAYMENTS = [
    ("o1", 1, "Credit_Card", 1, 60.00),
    ("o1", 2, "voucher", 1, 20.00),
    ("o1", 3, "voucher", 1, 20.00),
    ("o2", 1, "boleto", 1, 150.00),
    ("o2", 1, " BOLETO", 1, 150.00),
    ("o4", 1, "boleto", 1, 300.00),
    ("o5", 1, "boleto", 1, 80.00),
    ("o6", 1, "boleto", 1, 500.00),
    ("o8", 1, "boleto", 1, 900.00),
    ("o9", 1, "boleto", 1, 700.00),
    ("o10", 1, "voucher", 1, None),
]
PAYMENTS_SCHEMA = ("order_id string, payment_sequential bigint, payment_type string, "
                   "payment_installments bigint, payment_value double")

PRODUCTS = [
    ("p1", "Móveis", 10, 100, 1, 1.0, 1.0, 1.0, 1.0),
    ("p2", "ELETRÔNICOS", 10, 100, 1, 1.0, 1.0, 1.0, 1.0),
    ("p3", None, 10, 100, 1, 1.0, 1.0, 1.0, 1.0),
]
PRODUCTS_SCHEMA = ("product_id string, product_category_name string, product_name_length bigint, "
                   "product_description_length bigint, product_photos_qty bigint, product_weight_g double, "
                   "product_length_cm double, product_height_cm double, product_width_cm double")


def ts(text):
    return dt.datetime.fromisoformat(text)


# The mart, in any order.
EXPECTED_MART = [
    ("u1", "c1", "SP", "sao paulo", 2, 250.0, ts("2018-01-01 23:59:00"), ts("2018-03-01 08:00:00"), 31, 2.5,
     "eletronicos"),
    ("u1", "c1", "SP", "sao paulo", 2, 250.0, ts("2018-01-01 23:59:00"), ts("2018-03-01 08:00:00"), 31, 2.5,
     "moveis"),
    ("u2", "c2", "SP", "santa barbara d oeste", 1, 300.0, ts("2018-01-10 12:00:00"), ts("2018-01-10 12:00:00"),
     81, None, None),
    ("u1", "c3", "SP", "campinas", 1, 80.0, ts("2018-03-10 12:00:00"), ts("2018-03-10 12:00:00"), 22, None,
     "moveis"),
    ("u4", "c4", "RJ", "niteroi", 1, 500.0, ts("2018-03-20 12:00:00"), ts("2018-03-20 12:00:00"), 12, 10.0,
     "eletronicos"),
    ("u4", "c4", "RJ", "niteroi", 1, 500.0, ts("2018-03-20 12:00:00"), ts("2018-03-20 12:00:00"), 12, 10.0,
     "moveis"),
    ("u7", "c7", "sp", "taubate", 1, 700.0, ts("2018-03-30 12:00:00"), ts("2018-03-30 12:00:00"), 2, None,
     "eletronicos"),
    ("u8", "c8", "SP", None, 1, None, ts("2018-03-31 12:00:00"), ts("2018-03-31 12:00:00"), 1, None,
     "eletronicos"),
]

# The question as written, in this order.
EXPECTED_TOP_SPENDERS = [
    ("u8", None, "eletronicos"),
    ("u2", 300.0, None),
    ("u1", 250.0, "eletronicos"),
    ("u1", 250.0, "moveis"),
    ("u1", 80.0, "moveis"),
]

# Category spend beside the allocated spend, in any order.
EXPECTED_SPEND = [
    ("c1", "eletronicos", 150.0, 150.0),
    ("c1", "moveis", 200.0, 100.0),
    ("c2", None, 300.0, 300.0),
    ("c3", "moveis", 80.0, 80.0),
    ("c4", "eletronicos", 500.0, 250.0),
    ("c4", "moveis", 500.0, 250.0),
    ("c7", "eletronicos", 700.0, 700.0),
    ("c8", "eletronicos", None, None),
]

# The question as meant: distinct people, in this order.
EXPECTED_TOP_CUSTOMERS = [
    ("u1", 330.0, "moveis"),
    ("u2", 300.0, None),
    ("u8", None, "eletronicos"),
]


def frames(spark):
    return dict(
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
        orders=spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
        items=spark.createDataFrame(ITEMS, ITEMS_SCHEMA),
        payments=spark.createDataFrame(PAYMENTS, PAYMENTS_SCHEMA),
        products=spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
    )
