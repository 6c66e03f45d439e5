"""The star schema that reports, features and models read."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trayline.dimensions import (
    customers,
    kiosks,
    menu,
    modifiers,
    organizations,
    settings,
    weather,
)
from trayline.facts import (
    abandoned,
    devices,
    funnel,
    incidents,
    lines,
    orders,
    payments,
    surveys,
    timings,
    upsells,
)
from trayline.facts.modifiers import IMPRESSIONS, extract_modifier_impressions
from trayline.session import materialize_all
from trayline.sources.bookkeeping import registry_spec
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Warehouse

ORDER_LOAD = "order_warehouse"
EVENT_LOAD = "event_warehouse"
UPSELL_LOAD = "upsell_warehouse"
SURVEY_LOAD = "survey_warehouse"


class StarSchema:
    """Current dimensions and facts as lazy DataFrames.

    If the incremental order, event, upsell or survey load has run in ``warehouse_dir``, its facts are read
    from the stored tables. Everything else is derived from the feeds on demand. With ``before``
    (``yyyy/MM/dd/HH``), all facts are derived from the data received as of that hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        before: str | None = None,
    ):
        self.spark = spark
        self.feeds = Feeds(spark, source_dir, before)
        self._warehouse_dir = warehouse_dir

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that jobs write their results to."""
        return Warehouse(self.spark, self._warehouse_dir)

    def _has_run(self, load_name: str) -> bool:
        return (
            bool(self._warehouse_dir)
            and not self.feeds.before
            and self.warehouse[registry_spec(load_name)].exists
        )

    def precompute(self, *table_names: str) -> None:
        """Materialize the named tables to avoid recomputation in jobs that read them repeatedly."""
        for name, df in zip(
            table_names, materialize_all(*(getattr(self, name) for name in table_names))
        ):
            setattr(self, name, df)

    @cached_property
    def sites(self) -> DataFrame:
        """Organisations and locations, with owner and time zone."""
        return organizations.locations(self.feeds.org_feed)

    @cached_property
    def tenant_links(self) -> DataFrame:
        """Bridge table linking each location to its parents."""
        return organizations.tenant_links(self.feeds.org_feed)

    @cached_property
    def settings(self) -> DataFrame:
        """Kiosk settings by location."""
        return settings.build_location_settings(self.feeds.config_feed)

    @cached_property
    def kiosks(self) -> DataFrame:
        """Kiosk registrations."""
        return kiosks.KIOSKS.current(self.feeds.kiosk_feed)

    @cached_property
    def customers(self) -> DataFrame:
        """Loyalty accounts."""
        return customers.CUSTOMERS.current(self.feeds.customer_feed)

    @cached_property
    def menu_items(self) -> DataFrame:
        """Menu items and combos, without the location and category columns of their current record."""
        return menu.MENU_ITEMS.current(self.feeds.menu_feed).drop(
            "locationid", "categoryid", "categoryname"
        )

    @cached_property
    def listings(self) -> DataFrame:
        """Menu item listings by location and category."""
        return menu.LISTINGS.current(self.feeds.menu_feed).select(
            *menu.LISTING_KEY, *menu.LISTINGS.attributes
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Category names by location."""
        return menu.CATEGORIES.current(self.feeds.menu_feed).select(
            "locationid", "categoryid", "categoryname"
        )

    @cached_property
    def modifiers(self) -> DataFrame:
        """Modifiers."""
        return modifiers.MODIFIERS.current(self.feeds.modifier_feed)

    @cached_property
    def modifier_groups(self) -> DataFrame:
        """Modifier groups."""
        return modifiers.MODIFIER_GROUPS.current(self.feeds.modifier_feed)

    @cached_property
    def group_modifiers(self) -> DataFrame:
        """Bridge table linking modifier groups to modifiers."""
        return modifiers.GROUP_MODIFIERS.current(self.feeds.modifier_feed)

    @cached_property
    def modifier_rules(self) -> DataFrame:
        """Group-modifier links enriched with group and modifier attributes."""
        return modifiers.modifier_rules(
            self.group_modifiers, self.modifier_groups, self.modifiers
        )

    @cached_property
    def weather(self) -> DataFrame:
        """Weather by location, day and local hour."""
        return weather.build_hourly_weather(self.feeds.weather_days, self.sites)

    @cached_property
    def _documents(self) -> DataFrame:
        return orders.build_placed_orders(self.feeds.order_docs, self.sites)

    @cached_property
    def orders(self) -> DataFrame:
        """Headers of placed orders."""
        if self._has_run(ORDER_LOAD):
            return orders.read_placed_orders(self.warehouse)
        return orders.order_headers(self._documents)

    @cached_property
    def timed_orders(self) -> DataFrame:
        """Headers of placed orders with their page timings."""
        if self._has_run(ORDER_LOAD):
            return self.orders
        return timings.with_page_timings(
            self.orders, timings.session_pages(self.feeds.device_events)
        )

    @cached_property
    def order_types(self) -> DataFrame:
        """The order types of each kiosk, with their labels."""
        if self._has_run(ORDER_LOAD):
            return self.warehouse[orders.ORDER_TYPES].read()
        return orders.order_types(self.orders)

    @cached_property
    def lines(self) -> DataFrame:
        """Line items of placed orders."""
        if self._has_run(ORDER_LOAD):
            return lines.read_order_lines(self.warehouse)
        return lines.order_lines(self._documents)

    @cached_property
    def line_modifiers(self) -> DataFrame:
        """Modifiers purchased with order lines."""
        if self._has_run(ORDER_LOAD):
            return self.warehouse[lines.LINE_MODIFIERS].read()
        return lines.line_modifiers(self._documents)

    @cached_property
    def payments(self) -> DataFrame:
        """Payments for placed orders."""
        if self._has_run(ORDER_LOAD):
            return self.warehouse[payments.PAYMENTS].read()
        return payments.extract_order_payments(self._documents)

    @cached_property
    def refunds(self) -> DataFrame:
        """Refunds of paid orders."""
        if self._has_run(ORDER_LOAD):
            return self.warehouse[payments.REFUNDS].read()
        return payments.get_paid_order_refunds(
            payments.refund_deliveries(self.feeds.order_docs), self.orders
        )

    @cached_property
    def impressions(self) -> DataFrame:
        """Modifier recommendation impressions."""
        if self._has_run(UPSELL_LOAD):
            return self.warehouse[IMPRESSIONS].read()
        return extract_modifier_impressions(self._documents)

    @cached_property
    def prompts(self) -> DataFrame:
        """Upsell prompts."""
        if self._has_run(UPSELL_LOAD):
            return self.warehouse[upsells.PROMPTS].read()
        return upsells.extract_order_prompts(self.feeds.order_docs)

    @cached_property
    def offers(self) -> DataFrame:
        """Upsell offers with their selections."""
        if self._has_run(UPSELL_LOAD):
            return self.warehouse[upsells.OFFERS].read()
        return upsells.build_offer_rows(
            self.prompts,
            self.listings,
            settings.get_upsell_groups(self.feeds.config_feed),
        )

    @cached_property
    def item_surveys(self) -> DataFrame:
        """Item rating survey invitations with their answers."""
        if self._has_run(SURVEY_LOAD):
            return self.warehouse[surveys.INVITATIONS].read()
        sent_surveys = surveys.get_latest_sent_surveys(self.feeds.device_events)
        invitations = surveys.build_invitations(
            sent_surveys, orders.get_order_deliveries(self.feeds.order_docs), self.sites
        )
        answers = surveys.get_first_item_answers(
            self.feeds.survey_responses, self.sites
        )
        return surveys.apply_answers_to_invitations(
            invitations,
            answers,
            settings.get_survey_definitions(self.feeds.config_feed),
        )

    @cached_property
    def funnels(self) -> DataFrame:
        """Funnel milestones by session and device."""
        if self._has_run(EVENT_LOAD):
            return funnel.RUNNING_FUNNELS.read(self.warehouse)
        return funnel.aggregate_funnel_milestones(self.feeds.device_events)

    @cached_property
    def abandoned_orders(self) -> DataFrame:
        """Sessions that were cancelled or abandoned."""
        if self._has_run(EVENT_LOAD):
            return abandoned.read_abandoned_orders(self.warehouse)
        return abandoned.get_abandoned_sessions(self.feeds.device_events, self.kiosks)

    @cached_property
    def device_states(self) -> DataFrame:
        """Health states of live kiosks."""
        if self._has_run(EVENT_LOAD):
            return self.warehouse[devices.DEVICE_STATES].read()
        return devices.device_states(
            self.feeds.device_readings, kiosks.get_live_kiosks(self.kiosks, self.sites)
        )

    @cached_property
    def telemetry(self) -> DataFrame:
        """Hourly peak resource usage of live kiosks."""
        if self._has_run(EVENT_LOAD):
            return self.warehouse[devices.TELEMETRY].read()
        live_kiosks = kiosks.get_live_kiosks(self.kiosks, self.sites)
        return devices.with_fractions(
            devices.compute_telemetry_peaks(self.feeds.device_readings, live_kiosks)
        )

    @cached_property
    def incidents(self) -> DataFrame:
        """Failed order submissions."""
        if self._has_run(EVENT_LOAD):
            return self.warehouse[incidents.INCIDENTS].read()
        return incidents.get_failed_submissions(
            self.feeds.device_events, self.tenant_links
        )
