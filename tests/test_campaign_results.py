"""Reports on what paid traffic brought, with rows worked out by hand."""

from clicktrail.operators import lead_state as ls
from clicktrail.plans import campaign_results as cr
from rows import changes, feeds, found, leads, spend, visits

CLICK = ("vk", "cpc", "spring")


def test_deal_history(spark):
    snapshot = leads(spark, (1, "a", "2024-03-01", 0, 13, "2024-03-05"), (1, "a", "2024-03-01", 0, 13, "2024-03-05"), (2, "b", "2024-03-02", 5, 143, "2024-03-02"))
    feed = changes(spark,
                   (7, 1, "update", "2024-03-09", "a", "2024-03-01", 90, 142), (7, 1, "update", "2024-03-09", "a", "2024-03-01", 90, 142),  # delivered twice
                   (3, 1, "update", "2024-03-05", "a", "2024-03-01", 10, 17),    # at the snapshot's time: the change counts
                   (4, 1, "update", "2024-03-05", "a", "2024-03-01", 20, 17),    # and of two changes the later id
                   (9, 2, "delete", "2024-03-04", None, "2024-03-02", None, None), (8, 2, "insert", "2024-03-06", "b", "2024-03-02", 7, 13))
    assert found(ls.lead_history(snapshot, feed)) == [
        (1, "2024-03-05 00:00:00", "2024-03-09 00:00:00", "a", "2024-03-01 00:00:00", 20, None, 17),
        (1, "2024-03-09 00:00:00", None, "a", "2024-03-01 00:00:00", 90, None, 142),
        (2, "2024-03-02 00:00:00", "2024-03-04 00:00:00", "b", "2024-03-02 00:00:00", 5, None, 143),
        (2, "2024-03-06 00:00:00", None, "b", "2024-03-02 00:00:00", 7, None, 13)]
    open_ = ls.lead_history(snapshot, feed).where("valid_to is null")
    assert found(open_.select("lead_id", "amount", "valid_from")) == found(ls.upsert_leads(snapshot, feed).select("lead_id", "amount", "updated_at"))


def test_reopened_deal_closed_when_first_won(spark):
    sessions = visits(spark, ("a", "2024-03-01T23:00", *CLICK), ("b", "2024-03-01", *CLICK), ("c", "2024-03-01", *CLICK))
    snapshot = leads(spark, (1, "a", "2024-03-02", 1, 142, "2024-03-04"), (2, "b", "2024-03-02", 1, 142, "2024-03-11"), (3, "c", "2024-03-02", 1, 142))
    feed = changes(spark,
                   (1, 1, "update", "2024-03-20", "a", "2024-03-02", 1, 17), (2, 1, "update", "2024-03-30", "a", "2024-03-02", 1, 142),  # reopened, won again
                   (3, 3, "update", "2024-03-20", "c", "2024-03-02", 1, 143))                                                            # lost in the end
    assert found(cr.click_to_close_days(sessions, snapshot, feed)) == [("vk", 2, 6.5, 9.3)]


def test_payback_with_refunds(spark):
    sessions = visits(spark, ("a", "2024-03-04T10:00", *CLICK), ("b", "2024-03-10T23:59", *CLICK), ("c", "2024-03-11", *CLICK), ("d", "2024-03-11", "vk", "cpc", None))
    deals = leads(spark, (1, "a", "2024-03-04T12:00", 60, 142), (2, "a", "2024-03-06", None, 142), (3, "b", "2024-03-13T00:00", 50, 142),
                  (4, "b", "2024-03-12", 999, 143), (5, "c", "2024-03-12", 99, 142), (6, "d", "2024-03-12", 999, 142))
    ads = feeds(spark, (1, "2024-03-04", *CLICK, "x", 150), (1, "2024-03-10", *CLICK, "x", -40), (1, "2024-03-10", *CLICK, "x", None),
                (1, "2024-03-11", *CLICK, "x", 100), (2, "2024-03-11", "vk", "cpc", None, "x", 1), (2, "2024-03-18", *CLICK, "x", 5), (2, "2024-03-18", *CLICK, "x", -5))
    # 110 spent from Monday to Sunday, 60 back on the day of the click and 50 three days after; the next week stays 1 short.
    assert found(cr.campaign_payback_days(sessions, deals, ads)) == [
        ("2024-03-04", *CLICK, 110, 110, 3), ("2024-03-11", *CLICK, 100, 99, None)]


def test_landing_pages(spark):
    def page(text):
        return {"landing_page": text}
    sessions = visits(spark, ("a", "2024-03-01", *CLICK, page("https://s.ru/b?x=1#y")), ("a", "2024-03-01", *CLICK, page("https://s.ru/a#top?x")),
                      ("a", "2024-03-01", *CLICK, page(None)), ("b", None, *CLICK, page("https://s.ru/a?")), ("b", "2024-03-01", *CLICK, page(None)),
                      ("c", "2024-03-01", "vk", "CPC", "spring", page("https://s.ru/unpaid")), ("c", "2024-03-02", *CLICK, page("https://s.ru/A")))
    deals = leads(spark, (1, "a", "2024-03-01", 10, 142), (1, "a", "2024-03-01", 10, 142), (2, "b", "2024-03-05", 10, 143), (3, "c", "2024-03-01", 10, 142))
    assert found(cr.landing_page_results(sessions, deals)) == [
        ("https://s.ru/A", 1, 1, 0, 0, 0), ("https://s.ru/a", 2, 2, 1, 1, 10), ("https://s.ru/b", 1, 1, 0, 0, 0), (None, 2, 2, 1, 0, 0)]


def test_weeks_of_an_ads_life(spark):
    ad = (*CLICK, "red")

    def click(visitor, time):
        return (visitor, time, *CLICK, {"content": "red"})
    ads = feeds(spark, (1, "2024-02-28", *ad, 0), (1, "2024-02-29", *ad, 60), (1, "2024-03-06T05:00", *ad, 40), (1, "2024-03-07", *ad, 80),
                (1, "2024-03-14", *ad, None), (2, "2024-03-01", *CLICK, "free", 0), (3, "2024-03-01", *CLICK, None, 9))
    sessions = visits(spark, click("a", "2024-02-28T23:59"), click("a", "2024-02-29"), click("a", "2024-03-06T23:59"), click("b", "2024-03-06"),
                      click("a", "2024-03-07"), ("z", "2024-03-07", *CLICK, {"content": "Red"}))
    # Week 0 lasts to 6 March, the seventh day.
    assert found(cr.ad_wear_out(sessions, ads)) == [(*ad, 0, 100, 2, 50.0, 1.0), (*ad, 1, 80, 1, 80.0, 1.6), (*ad, 2, 0, 0, None, None)]


def test_weekdays_of_sources(spark):
    # 3 March is a Sunday.  The lead of Monday belongs to the click of Sunday.
    sessions = visits(spark, ("a", "2024-03-03T23:59", *CLICK), ("a", "2024-03-10", *CLICK), ("b", "2024-03-04", *CLICK), ("b", None, *CLICK), ("c", "2024-03-04", None, "cpc", "x"))
    deals = leads(spark, (1, "a", "2024-03-04", 30, 142), (2, "c", "2024-03-05", 30, 142))
    ads = feeds(spark, (1, "2024-03-04", *CLICK, "x", 5), (1, "2024-03-11", *CLICK, "x", 5), (1, "2024-03-06", "ya", "cpc", None, "x", None))
    assert found(cr.weekday_source_profile(sessions, deals, ads)) == [("vk", 1, 10, 1, 0, 0), ("vk", 7, 0, 1, 1, 30), ("ya", 3, 0, 0, 0, 0)]


def test_revenue_as_it_was_known(spark):
    sessions = visits(spark, ("a", "2024-03-30", *CLICK), ("b", "2024-04-01", *CLICK))
    snapshot = leads(spark, (1, "a", "2024-03-31", 100, 142, "2024-03-31"), (2, "b", "2024-04-02", 7, 13, "2024-04-02"))
    feed = changes(spark, (1, 1, "update", "2024-05-01", "a", "2024-03-31", 40, 142),  # known only after the end of April
                   (2, 2, "delete", "2024-05-09", None, "2024-04-02", None, None))
    assert found(cr.revenue_restatement(sessions, snapshot, feed)) == [
        ("2024-04-01", "2024-03-01", "vk", 1, 1, 100),
        ("2024-05-01", "2024-03-01", "vk", 1, 1, 100), ("2024-05-01", "2024-04-01", "vk", 1, 0, 0),
        ("2024-06-01", "2024-03-01", "vk", 1, 1, 40)]


def test_cost_of_winning_a_customer(spark):
    sessions = visits(spark, ("a", "2024-03-01T08:00", *CLICK), ("a", "2024-03-01T08:00", *CLICK), ("z", "2024-03-01T09:00", *CLICK),
                      ("a", "2024-03-02", "vk", "cpc", None), ("a", "2024-03-09", *CLICK), ("b", "2024-03-09", *CLICK))
    deals = leads(spark, (1, "a", "2024-03-03", 100, 142), (2, "a", "2024-03-10", None, 142), (3, "b", "2024-03-08", 5, 142), (4, "z", "2024-03-10", 5, 143))
    ads = {"vk_ads": spend(spark, "vk_ads", (1, "2024-03-01T05:00", *CLICK, "x", 20), (1, "2024-03-02", "vk", "cpc", None, "x", 500)),
           "ya_ads": spend(spark, "ya_ads", (1, "2024-03-01", *CLICK, "x", 10))}
    assert found(cr.customer_acquisition_costs(sessions, deals, ads)) == [
        ("a", "2024-03-03 00:00:00", 2, 100, 3, 20.0), ("b", "2024-03-08 00:00:00", 1, 5, 0, 0.0)]
