"""Licence notices in template markup, label first.

``<<opt>>...<</opt>>`` encloses wording that may be missing, ``<<var>>`` stands
for any words, such as names.
"""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice<<opt>> (including the next paragraph)<</opt>> shall be included
in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and<<opt>>/or<</opt>> distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var>> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<opt>>1.<</opt>> Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
<<opt>>2.<</opt>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_ENDORSEMENT = """
<<opt>>3.<</opt>> Neither the name of <<var>> may be used to endorse or promote products derived from this software
without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var>> BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

GPL = "<<opt>> GNU<</opt>> General Public License<<opt>> as published by the Free Software Foundation<</opt>>"

# Names of the Creative Commons licences in the spellings of their versions.
CREATIVE_COMMONS = {
    "cc-by": ("Attribution",),
    "cc-by-sa": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "cc-by-nd": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "cc-by-nc": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "cc-by-nc-sa": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike",
                    "Attribution-Non-Commercial-Share Alike"),
    "cc-by-nc-nd": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                    "Attribution-Non-Commercial-No Derivative Works"),
}
VERSION = ("<<opt>> 1.0<</opt>><<opt>> 2.0<</opt>><<opt>> 2.5<</opt>><<opt>> 3.0<</opt>><<opt>> 4.0<</opt>>"
           "<<opt>> Generic<</opt>><<opt>> Unported<</opt>><<opt>> International<</opt>>")
UNDER = "licensed under<<opt>> a<</opt>><<opt>> the<</opt>>"

TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "<<opt>>Released<</opt>><<opt>>Licensed<</opt>> under the<<opt>> terms of the<</opt>> MIT License"),
    ("mit", MIT),
    ("isc", ISC),
    ("bsd-2-clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    *((f"gpl-{version}.0", f"licensed under the<<opt>> terms of the<</opt>>{GPL} version {version}")
      for version in (2, 3)),
    *((f"gpl-{version}.0", f"redistribute it and/or modify it under the terms of the{GPL}<<opt>>, either<</opt>> "
                           f"version {version}<<opt>> of the License<</opt>>") for version in (2, 3)),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((label, f"{UNDER} {label}") for label in CREATIVE_COMMONS),
    *((label, f"{UNDER} Creative Commons {name}{VERSION} License")
      for label, names in CREATIVE_COMMONS.items() for name in names),
    ("copyright", "Copyright <<var>> All rights reserved"),
)
