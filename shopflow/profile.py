"""Per-storefront extraction profile.

Element ids, class names, the default specification group and the allowed
domains of the storefronts are parameters, not constants of the code, so a new
storefront with the same page layout is a new profile.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StoreProfile:
    # Allowed domain -> storefront tag; subdomains of a domain are allowed too.
    domains: dict[str, str] = field(
        default_factory=lambda: {"alpha-shop.example": "alpha", "beta-mart.example": "beta"}
    )
    # Id of the element holding the product JSON-LD.
    jsonld_id: str = "productld"
    # Ids of the hidden inputs holding the list price and the selling price.
    price_origin_id: str = "PriceOriginGTM"
    price_present_id: str = "DisPriceGTM"
    # Exact class of a specification box, and the group name of a box without heading.
    spec_box_class: str = "box-specifi"
    default_spec_group: str = "Thông số kỹ thuật"

    def source_of_host(self, host: Column) -> Column:
        """Storefront tag of a host: equal to, or a subdomain of, an allowed domain."""
        h = F.lower(host)
        out = None
        for domain, tag in self.domains.items():
            cond = (h == F.lit(domain)) | h.endswith(F.lit("." + domain))
            out = F.when(cond, F.lit(tag)) if out is None else out.when(cond, F.lit(tag))
        return out if out is not None else F.lit(None).cast("string")

    def source_of_url(self, url: Column) -> Column:
        return self.source_of_host(F.try_parse_url(url, F.lit("HOST")))


DEFAULT_PROFILE = StoreProfile()
