"""Infer an HTML element's semantic roles from its tag and attribute tokens."""

from __future__ import annotations

import functools
import re
from enum import IntFlag, auto


class Role(IntFlag):
    """Role flags for a DOM node, which may have several. These are model features, not rules."""

    TEXT = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENTS = auto()
    HIDDEN = auto()
    # The tag itself marks the element as boilerplate, a stronger signal than a class name.
    SET_APART = auto()

    STORY = ARTICLE | MAIN | CONTENT
    FURNITURE = (
        MENU | HEADER | FOOTER | SIDEBAR | NOTICE | ADVERT | FORM | COMMENTS | HIDDEN
    )


TAGS = {
    Role.PARAGRAPH: "p blockquote pre figcaption",
    Role.HEADLINE: "h1",
    Role.HEADING: "h2 h3 h4 h5 h6",
    Role.LIST: "ul ol dl li dt dd",
    Role.TABLE: "table tr td th",
    Role.ARTICLE: "article",
    Role.MAIN: "main",
    Role.MENU: "nav menu",
    Role.HEADER: "header",
    Role.FOOTER: "footer",
    Role.SIDEBAR: "aside",
    Role.NOTICE: "dialog",
    Role.FORM: "form fieldset button label select",
    Role.HIDDEN: "template svg audio video canvas object",
}

# Tokens commonly found in class, id and role attributes.
TOKENS = {
    Role.CONTENT: "article content entry main post story text body prose",
    Role.MENU: "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toc topbar tags",
    Role.HEADER: "header masthead head hdr logo",
    Role.FOOTER: "footer foot ftr contentinfo copyright colophon legal",
    Role.SIDEBAR: "sidebar side aside rail widget complementary related recommended trending"
    " popular share sharing social",
    Role.NOTICE: "notice cookie cookies consent gdpr alert modal popup dialog overlay paywall"
    " disclaimer notification",
    Role.ADVERT: "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo"
    " promotion sponsor sponsored",
    Role.FORM: "form search login signup subscribe newsletter",
    Role.COMMENTS: "comment comments commentlist reply replies respond responses discussion disqus",
    Role.HIDDEN: "hidden",
}

_ROLE_OF_TAG = {tag: role.value for role, tags in TAGS.items() for tag in tags.split()}
_ROLE_OF_TOKEN = {
    token: role.value for role, tokens in TOKENS.items() for token in tokens.split()
}
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-comments", "comments-open" or "category-social" describe an element's
# contents, state or topic rather than its role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![\w-])(?:(?:has|with|no|category|tag)[-_]\S*"
    r"|comments[-_](?:open|closed|enabled|disabled))"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HEADINGS = (Role.HEADLINE | Role.HEADING).value
_BOILERPLATE_TAG_ROLES = (
    Role.MENU | Role.FOOTER | Role.SIDEBAR | Role.NOTICE | Role.HIDDEN
).value


def get_element_roles(tag: str, attributes: str) -> int:
    """Return an element's role bitmask from its tag and raw attribute string."""
    roles = _ROLE_OF_TAG.get(tag, 0)
    if roles & _BOILERPLATE_TAG_ROLES:
        roles |= Role.SET_APART.value
    if "-" in tag:
        roles |= _get_name_roles(tag)
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # Ignore heading ids: they are slugs of the heading text and carry no layout information.
        if name in _NAMING_ATTRIBUTES and not (name == "id" and roles & _HEADINGS):
            roles |= _get_name_roles(value)
        elif name == "hidden" or name == "style" and _INVISIBLE.search(value):
            roles |= Role.HIDDEN.value
    return roles


@functools.lru_cache(maxsize=4096)
def _get_name_roles(name: str) -> int:
    tokens = _TOKEN.findall(_DESCRIPTIVE_NAME.sub("", name))
    return sum({_ROLE_OF_TOKEN.get(token.lower(), 0) for token in tokens})
