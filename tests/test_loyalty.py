"""Returns, repeat purchases and review words on small rows, made up for the tests."""

import datetime as dt
import random

from giftmart.operators.history import customer_month_features
from giftmart.operators.loyalty import match_cancellations, repeat_purchase_rate, repurchase_after_review
from giftmart.operators.review_text import low_rating_words, review_text_quality

LINE = ("InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate date, "
        "UnitPrice double, CustomerID string, Country string")
REVIEW = "rating float, text string, user_id bigint, timestamp bigint"


def line(invoice, day, quantity=1, code="A", customer="7", price=2.0):
    return invoice, code, "MUG", quantity, day and dt.date.fromisoformat(day), price, customer, "UK"


def review(rating, day, user=7, text="fine"):
    millis = day and int(dt.datetime.fromisoformat(day + "T12:00:00+00:00").timestamp() * 1000)
    return rating, text, user, millis


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_cancellation_finds_the_latest_sale_that_covers_it(spark):
    lines = spark.createDataFrame([
        line("1", "2011-01-01", 10), line("2", "2011-02-01", 3), line("3", "2011-02-01", 4),
        line("4", "2011-03-09", 99),                                   # after the cancellation
        line("C5", "2011-03-01", -4), line("C5", "2011-03-01", -4), line("C6", "2011-03-01", -5),
        line("C7", "2011-03-01", -11), line("C8", None, -1), line("C9", "2011-03-01", -1, customer=None),
        line("10", "2011-01-01", 5, customer=" "), line("C11", "2011-03-01", -1, customer=" "),
        line("C12", "2011-03-09", -2 ** 31), line("C13", "2011-01-01", -10)], LINE)
    got = {(r.InvoiceNo, r.sale_invoice, r.days_to_cancel) for r in match_cancellations(lines).collect()}
    assert match_cancellations(lines).count() == 9
    assert got == {("C5", "3", 28), ("C6", "1", 59), ("C7", None, None), ("C8", None, None), ("C9", None, None),
                   ("C11", None, None), ("C12", None, None), ("C13", "1", 0)}


def test_cancellations_of_one_popular_product_match_as_by_search(spark):
    rng = random.Random(5)
    quantities = [1, 2, 3, 6, 7, 8, 12, 64, 1000, 2 ** 31 - 1]
    made = []
    for n in range(600):
        day = str(dt.date(2011, 1, 1) + dt.timedelta(days=rng.randrange(60)))
        units = rng.choice(quantities)
        made.append(line(f"C{n}", day, -units) if n % 4 == 0 else line(str(n), day, units))
    want = []
    for invoice, code, _, quantity, day, _, customer, _ in made:
        if quantity < 0:
            fits = [(s[4], s[0]) for s in made if 0 < -quantity <= s[3] and s[4] <= day]
            sale = max(fits, default=(None, None))
            want.append((invoice, sale[1], sale[0]))
    got = match_cancellations(spark.createDataFrame(made, LINE)).select("InvoiceNo", "sale_invoice", "sale_date")
    assert rows(got) == sorted(want, key=repr)


def test_repeat_purchases_count_days_not_invoices(spark):
    lines = [line("1", "2011-01-01"), line("2", "2011-01-01"), line("3", "2011-06-01", customer="8"),
             line("4", "2011-08-30", customer="8"), line("5", "2011-01-01", customer="9"),
             line("6", "2011-04-02", customer="9"), line("7", "2011-01-01", code="B"), line("C8", "2011-01-02")]
    want = [("A", 3, 1, 1 / 3), ("B", 1, 0, 0.0)]  # 90 days apart count, 91 don't
    assert rows(repeat_purchase_rate(spark.createDataFrame(lines, LINE))) == want
    assert rows(repeat_purchase_rate(spark.createDataFrame(lines * 2, LINE))) == want
    assert rows(repeat_purchase_rate(spark.createDataFrame([], LINE))) == []


def test_purchases_after_a_review(spark):
    lines = spark.createDataFrame([line("1", "2011-01-01"), line("2", "2011-04-01"), line("3", "2011-05-01", customer="8")], LINE)
    reviews = spark.createDataFrame([
        review(5.0, "2011-01-01"), review(5.0, "2011-01-01"), review(5.0, "2011-04-01"),  # 90 days, and the last day
        review(3.5, "2010-12-31"), review(3.5, "2011-04-30", 8),                           # before any purchase
        review(1.0, "2011-10-02"), review(1.0, "2011-10-03"), review(None, "2011-01-01"), review(2.0, None)], REVIEW)
    assert rows(repurchase_after_review(lines, reviews)) == [(1.0, 1, 0, 0.0), (5.0, 3, 2, 2 / 3)]


def test_later_events_leave_a_customers_earlier_months_alone(spark):
    early = [line("1", "2011-01-10", 2), line("2", "2011-03-05", 1), line("2", "2011-03-05", 1)]
    written = [review(4.0, "2010-12-01"), review(None, "2011-01-31"), review(1.0, "2011-02-01")]
    more = [line("3", "2011-05-01", 50), line("9", "2011-05-01", customer="8")]
    before = customer_month_features(spark.createDataFrame(early, LINE), spark.createDataFrame(written, REVIEW))
    after = customer_month_features(spark.createDataFrame(early + more, LINE),
                                    spark.createDataFrame(written + [review(5.0, "2011-05-02")], REVIEW))
    first = sorted(map(tuple, before.collect()))
    assert len(first) == 12
    assert first[:3] == [("7", "2011-01", 1, 4.0, 21, 2, 4.0, True), ("7", "2011-02", 1, 4.0, 49, 3, 2.5, True),
                         ("7", "2011-03", 2, 8.0, 26, 3, 2.5, False)]
    assert [r[7] for r in first[8:]] == [False, None, None, None]
    known = [r[:7] for r in sorted(map(tuple, after.where("CustomerID = '7'").collect()))]
    assert known[:4] == [r[:7] for r in first[:4]] and known[4] != first[4][:7]


def test_words_count_once_a_review_whatever_their_case(spark):
    texts = [(1.0, "Broken, broken <b class='Mug'>BROKEN</b> mug"), (1.0, "broken2mug"), (5.0, "Mug"), (5.0, "été mug"),
             (None, "mug"), (2.0, None)]
    reviews = spark.createDataFrame([(r, t, 1, 1) for r, t in texts], REVIEW)
    got = low_rating_words(reviews, min_reviews=1).collect()
    assert [tuple(r) for r in got][:1] == [("broken", 2, 2, 1.0, 2.0)]
    assert {r.word: (r.n_reviews, r.n_low) for r in got} == {"broken": (2, 2), "mug": (4, 2), "été": (1, 0)}
    assert [r.lift for r in low_rating_words(reviews.where("rating = 5"), min_reviews=2).collect()] == [None]


def test_text_flags_per_month(spark):
    long = "a text that is long enough to say something"
    reviews = spark.createDataFrame([
        review(5.0, "2011-01-01", text=long), review(5.0, "2011-01-01", text=long + "<br />"),
        review(5.0, "2011-01-31", text=long + " ⭐"), review(5.0, "2011-01-31", text=" \n" + "x" * 19 + "\t" * 9),
        review(5.0, None, text="a < b > c, 1 <3 and 2 <> 4, é"), review(5.0, None, text=None), review(5.0, None, text="🎁")], REVIEW)
    assert rows(review_text_quality(reviews)) == [
        ("2011-01", 4, 0.25, 0.25, 0.25, 0.75), (None, 2, 0.0, 0.5, 0.5, 0.5)]
